"""Count the tokens a unigram tokenizer (Kudo, 2018) would produce, without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in the text. A Viterbi pass keeps
only the best score and its token count at each position, so no lattice is stored and no backtracking
is needed.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillscope.llm.arrays import Batches, make_byte_mask, lengths_to_offsets
from tillscope.llm.chunks import ChunkCache, split_into_chunks, slice_for_lookup
from tillscope.llm.documents import select_texts
from tillscope.skew import repartition_small_scan

# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0
# SentencePiece's placeholder for a space.
_SPACE_MARKER = "▁"


class UnigramCounter:
    """Counts the tokens in the highest-scoring segmentation, following unigram tokenizer rules.

    * Ties at a position go to the segmentation with the longest final piece.
    * A character with no single-character piece may be matched as unknown. That match is tried last.
    * With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Without it,
      consecutive unknown characters count as a single token.

    Scores are summed in double precision to match the ``tokenizers`` library.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._byte_fallback = byte_fallback
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._separable = _separable_bytes(scores, byte_fallback)
        self._memo = ChunkCache(
            lambda chunks: pa.array(map(self.count, chunks.to_pylist()), pa.int64())
        )

    def count(self, text: str) -> int:
        """Return the token count of a single text."""
        # Matches are ordered by end position, longest first. The extra entry at index -1 is the initial state.
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            matches = heapq.merge(
                matches, self._unknown_matches(text), key=itemgetter(0)
            )
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown_pos = None
        for end_pos, (length, score, n_tokens) in matches:
            score += best_scores[end_pos - length]
            if score > best_scores[end_pos]:
                if not n_tokens:
                    n_tokens = int(last_unknown_pos != end_pos - 1)
                    last_unknown_pos = end_pos
                best_scores[end_pos] = score
                counts[end_pos] = counts[end_pos - length] + n_tokens
        return counts[len(text) - 1]

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, summed over chunks split at guaranteed token boundaries."""
        chunks, offsets = split_into_chunks(texts, self._cuts)
        return np.diff(lengths_to_offsets(self._memo(chunks).to_numpy())[offsets])

    def _unknown_matches(
        self, text: str
    ) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Yield matches for unknown characters in the automaton's format.

        A token count of zero is a sentinel for "one token, unless it continues a run of unknowns".
        """
        for position, character in enumerate(text):
            if character not in self._characters:
                yield position, (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else 0,
                )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self._separable[data[:-1], data[1:]]) + 1


def _separable_bytes(scores: Mapping[str, float], byte_fallback: bool) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs that every segmentation separates with a token boundary."""
    separable = np.ones((256, 256), bool)
    separable[:, 0x80:0xC0] = False
    for pair in {pair for piece in scores for pair in pairwise(piece.encode())}:
        separable[pair] = False
    if not byte_fallback:
        in_vocab = make_byte_mask(
            "".join(piece for piece in scores if len(piece.encode()) == 1).encode()
        )
        separable &= in_vocab[:, None] | in_vocab[None, :]
    return separable


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row. An empty text has zero tokens.

    The vocabulary, scores and text normalisation come from a SentencePiece model file, which is
    serialized with the tasks. Segmentation always uses the unigram algorithm, so for a model trained
    as BPE the counts do not reflect its merge order.
    """
    count_fn = partial(_count_batch_tokens, model=Path(model_path).read_bytes())
    return repartition_small_scan(select_texts(docs), "doc_id").mapInArrow(
        count_fn, "doc_id BIGINT, n_tokens BIGINT"
    )


def _count_batch_tokens(batches: Batches, model: bytes) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model)
    counter = None
    for batch in slice_for_lookup(batches):
        counter = counter or _build_counter(processor)
        texts = [
            processor.normalize(text).replace(_SPACE_MARKER, " ")
            for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": counter.count_all(pa.array(texts, pa.string())),
            }
        )


def _build_counter(processor: SentencePieceProcessor) -> UnigramCounter:
    ids = list(range(processor.get_piece_size()))
    special_checks = (
        processor.is_unknown,
        processor.is_control,
        processor.is_unused,
        processor.is_byte,
    )
    entries = zip(
        processor.id_to_piece(ids),
        processor.get_score(ids),
        *(check(ids) for check in special_checks)
    )
    scores = {
        piece.replace(_SPACE_MARKER, " "): score
        for piece, score, *is_special in entries
        if not any(is_special)
    }
    return UnigramCounter(scores, byte_fallback=any(processor.is_byte(ids)))
