"""Pack tokenized documents into training sequences by vector best-fit (based on Panigrahy et al., 2011).

A sequence has three capacities: tokens, documents, and attention cost, which under a block-diagonal
mask is the sum of the squared lengths of its pieces. Pieces are placed longest first, each in the
lowest-cost open sequence that satisfies all three capacity constraints.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.arrays import Batches, binary_array, segment_ids, concat_ranges
from tillscope.llm.documents import hash_group, select_texts
from tillscope.llm.encoding import Encoder
from tillscope.skew import repartition_small_scan
from tillscope.storage import materialize

# Maps the remaining capacity (``room``) of candidate sequences, a piece's demand and the weights to a cost
# per sequence. Inputs are fractions of the capacities, with one row per capacity. The lowest cost is
# chosen, and ties go to the sequence opened first.
PlacementRule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def residual_norm(
    room: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted squared norm of the capacity remaining after placement."""
    return (weights * (room - demand) ** 2).sum(axis=0)


def dot_product(
    room: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted dot product of ``room`` and ``demand``, lowest where the most needed capacity is scarcest."""
    return (weights * room * demand).sum(axis=0)


@dataclass(frozen=True)
class BestFit:
    """Sequence capacities and the placement rule for best-fit bin packing.

    Attributes:
        attention: The maximum attention cost. Defaults to the cost of one piece that fills the sequence.
        weights: The relative weights of tokens, documents and attention cost in the ``rule``.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    rule: PlacementRule = residual_norm
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self) -> None:
        if self.capacities.min() < 1:
            raise ValueError(
                f"every capacity must be positive, got {self.capacities.ravel().tolist()}"
            )

    @property
    def capacities(self) -> np.ndarray:
        """The token, document and attention capacities as a column vector."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([[self.tokens], [self.documents], [attention]])

    @property
    def piece_tokens(self) -> int:
        """The maximum piece length that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacities[2, 0]))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence index and offset within it. ``lengths`` must be sorted in descending order."""
        capacities = self.capacities
        weights = np.array(self.weights)[:, None]
        demands = np.stack([lengths, np.ones_like(lengths), lengths**2])
        sequences = np.arange(len(lengths))
        offsets = np.zeros(len(lengths), np.int64)
        remaining = np.repeat(capacities, len(lengths), axis=1)
        # Two pieces longer than half a sequence cannot share one, so each opens a new sequence.
        num_open = int((2 * lengths > self.tokens).sum())
        remaining[:, :num_open] -= demands[:, :num_open]
        for piece_idx in range(num_open, len(lengths)):
            demand = demands[:, piece_idx, None]
            candidates = np.flatnonzero((remaining[:, :num_open] >= demand).all(axis=0))
            if len(candidates):
                costs = self.rule(
                    remaining.take(candidates, axis=1) / capacities,
                    demand / capacities,
                    weights,
                )
                best_idx = candidates[costs.argmin()]
            else:
                best_idx, num_open = num_open, num_open + 1
            sequences[piece_idx], offsets[piece_idx] = (
                best_idx,
                self.tokens - remaining[0, best_idx],
            )
            remaining[:, best_idx] -= demand[:, 0]
        return sequences, offsets


@dataclass(frozen=True)
class PackedCorpus:
    """A packed corpus. Token ids are stored as little-endian unsigned 32-bit integers in binary columns.

    Attributes:
        pieces: ``piece_id``, ``doc_id``, ``piece`` (zero-based), ``start`` (in its document), ``length``, ``ids``.
        places: ``piece_id``, ``sequence_id`` and ``offset`` (in the sequence, contiguous from 0).
    """

    pieces: DataFrame
    places: DataFrame

    def sequences(self) -> DataFrame:
        """Return each sequence's ``sequence_id``, ``n_tokens``, ``ids``, and per-piece ``doc_ids`` and ``lengths``."""
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        )
        grouped = self.pieces.join(self.places, "piece_id").groupBy("sequence_id")
        return grouped.agg(
            F.sum("length").alias("n_tokens"), sorted_pieces.alias("members")
        ).select(
            "sequence_id",
            "n_tokens",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 0,
    fit: BestFit = BestFit(),
    pieces_per_task: int = 8192,
) -> PackedCorpus:
    """Tokenize, split and pack all documents.

    Each document's token ids are followed by ``end_id``, so an empty document is a one-token piece. Only
    documents too long for a sequence are split, into pieces of ``fit.piece_tokens`` plus a remainder.
    Pieces are hash-partitioned into groups of about ``pieces_per_task``, each a representative sample of
    lengths. Groups are packed independently, at the cost of about one partially filled sequence each.
    Pieces of equal length are placed in id order.
    """
    tokenize = partial(
        _tokenize_and_split,
        encoder=Encoder(tokenizer_path, end_id),
        piece_tokens=fit.piece_tokens,
    )
    pieces = repartition_small_scan(select_texts(docs), "doc_id").mapInArrow(
        tokenize, "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    )
    pieces = materialize(
        pieces.withColumn("piece_id", F.monotonically_increasing_id()), "zstd"
    )
    num_groups = max(math.ceil(pieces.count() / pieces_per_task), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        tie_breakers = [(key, "ascending") for key in ("doc_id", "piece", "piece_id")]
        group = group.sort_by([("length", "descending"), *tie_breakers])
        sequences, offsets = fit.place(group["length"].to_numpy())
        sequence_ids = sequences * num_groups + group["group"].to_numpy()
        return pa.table(
            {
                "piece_id": group["piece_id"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    pieces_with_group = pieces.drop("ids", "start").withColumn(
        "group", hash_group(num_groups, "doc_id", "piece")
    )
    placements = pieces_with_group.groupBy("group").applyInArrow(
        pack_group, "piece_id BIGINT, sequence_id BIGINT, offset BIGINT"
    )
    return PackedCorpus(pieces, placements)


def _tokenize_and_split(
    batches: Batches, encoder: Encoder, piece_tokens: int
) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids, offsets in encoder.encode(batches):
        piece_counts = -(-np.diff(offsets) // piece_tokens)
        doc_idx = segment_ids(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        piece_offsets = np.append(offsets[doc_idx] + piece_idx * piece_tokens, len(ids))
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_idx],
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * piece_tokens,
                "length": np.diff(piece_offsets),
                "ids": binary_array(ids, piece_offsets),
            }
        )
