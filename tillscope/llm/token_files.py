"""Read and write a tokenized corpus as compact binary files.

Token ids are remapped to their corpus frequency rank, so that most fit in one byte, and encoded with
:mod:`~tillscope.llm.stream_vbyte`. An output folder contains:

* ``ranks.parquet``: ``rank``, ``token_id`` and ``count``; ties are broken by ascending token id.
* ``tokens/``: the token files, with documents sorted by ``doc_id`` within and across files.
* ``manifest.parquet``: each ``file``, its ``n_documents`` and ``n_tokens``, and ``start``, its token offset
  in the corpus. It is written last, so its presence marks the output as complete.

A file is a sequence of independently decodable blocks. All numbers are little-endian::

    "SVB1" | documents u32 | tokens u64 | data bytes u64 | CRC-32 of the body u32
    body: doc_id i64 each | tokens u32 each | control bytes | data bytes
    one line feed

The trailing line feed comes from Spark's text writer. Using that writer supports every file system
that Spark does, and ensures that output from failed or duplicate task attempts is never committed.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.llm import stream_vbyte
from tillscope.llm.arrays import (
    Batches,
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    slice_batches,
)
from tillscope.llm.documents import select_texts
from tillscope.llm.encoding import Encoder
from tillscope.skew import (
    Transform,
    already_stored,
    broadcast_if_small,
    repartition_small_scan,
)
from tillscope.storage import join_path, staging, materialize_parquet

_MAGIC = b"SVB1"
_HEADER_FORMAT = "<4sIQQI"
_HEADER_SIZE = struct.calcsize(_HEADER_FORMAT)
_BYTES_PER_DOCUMENT = 12
_TASKS_PER_SECTION = 1024


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    blocks_per_file: int = 128,
) -> None:
    """Tokenize each document once and write the token ids to a new folder.

    ``end_id`` is appended to every document, so an empty document has one token. Blocks hold roughly
    250,000 tokens, but a document is never split across blocks. Rows with a duplicate ``doc_id`` are all
    written, ordered by the bytes of their token ids.
    """
    encoder = Encoder(tokenizer_path, end_id)
    id_type = np.min_scalar_type(encoder.id_count - 1)
    with staging(docs.sparkSession, "zstd") as stage:
        tokenize = partial(_tokenize, encoder=encoder, id_type=id_type)
        tokenized = stage(
            repartition_small_scan(select_texts(docs), "doc_id").mapInArrow(
                tokenize, "doc_id BIGINT, ids BINARY"
            )
        )
        ranks = materialize_parquet(
            _rank_by_frequency(tokenized, id_type, encoder.id_count),
            join_path(folder, "ranks.parquet"),
        )
        ids_by_rank = _collect_ids_by_rank(ranks)
        rank_of = np.zeros(encoder.id_count, np.uint32)
        rank_of[ids_by_rank] = np.arange(len(ids_by_rank))

        sorted_docs = tokenized.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "ids"
        )
        blocks = sorted_docs.mapInArrow(
            partial(_encode_blocks, rank_of=rank_of, id_type=id_type), "block BINARY"
        )
        writer = blocks.select(F.col("block").cast("string")).write.option(
            "maxRecordsPerFile", blocks_per_file
        )
        writer.text(join_path(folder, "tokens"), compression="none", lineSep="\n")
        _build_manifest(_read_files(docs.sparkSession, folder), stage).write.parquet(
            join_path(folder, "manifest.parquet")
        )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds the original tokenizer ids as little-endian unsigned 32-bit integers. A corrupt block
    fails the job.
    """
    ids_by_rank = _collect_ids_by_rank(
        spark.read.parquet(join_path(folder, "ranks.parquet"))
    )
    manifest = spark.read.parquet(join_path(folder, "manifest.parquet")).select(
        "file", "start"
    )
    files = _read_files(spark, folder).join(
        broadcast_if_small(manifest, already_stored), "file"
    )
    return files.mapInArrow(
        partial(_decode_files, ids_by_rank=ids_by_rank),
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def decode_file(
    content: bytes | memoryview,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document ids, per-document token counts and concatenated token ranks of each block."""
    for n_documents, n_tokens, body in _iter_blocks(memoryview(content)):
        control = np.frombuffer(
            body,
            np.uint8,
            stream_vbyte.control_size(n_tokens),
            _BYTES_PER_DOCUMENT * n_documents,
        )
        data = np.frombuffer(
            body, np.uint8, offset=_BYTES_PER_DOCUMENT * n_documents + len(control)
        )
        doc_ids = np.frombuffer(body, "<i8", n_documents)
        lengths = np.frombuffer(body, "<u4", n_documents, 8 * n_documents)
        yield doc_ids.copy(), lengths.astype(np.int64), stream_vbyte.decode(
            control, data, n_tokens
        )


def _iter_blocks(content: memoryview) -> Iterator[tuple[int, int, memoryview]]:
    """Validate each block's magic number and checksum, and yield its document count, token count and body."""
    offset = 0
    while offset < len(content):
        magic, n_documents, n_tokens, data_size, checksum = struct.unpack_from(
            _HEADER_FORMAT, content, offset
        )
        body_size = (
            _BYTES_PER_DOCUMENT * n_documents
            + stream_vbyte.control_size(n_tokens)
            + data_size
        )
        body = content[offset + _HEADER_SIZE : offset + _HEADER_SIZE + body_size]
        if magic != _MAGIC or zlib.crc32(body) != checksum:
            raise ValueError(f"damaged token block at byte {offset}")
        yield n_documents, n_tokens, body
        offset += _HEADER_SIZE + body_size + 1


def _tokenize(
    batches: Batches, encoder: Encoder, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids, offsets in encoder.encode(batches):
        yield pa.record_batch(
            {"doc_id": doc_ids, "ids": binary_array(ids.astype(id_type), offsets)}
        )


def _rank_by_frequency(
    tokenized: DataFrame, id_type: np.dtype, vocab_size: int
) -> DataFrame:
    """Rank the observed token ids by frequency. The vocabulary size bounds the row count, so one task is enough."""

    def count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                get_bytes_and_offsets(batch["ids"])[0].view(id_type),
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_tokens, "token_id BIGINT, count BIGINT"
    )
    counts = partial_counts.groupBy("token_id").agg(F.sum("count").alias("count"))
    return counts.select(
        (F.row_number().over(Window.orderBy(F.desc("count"), "token_id")) - 1).alias(
            "rank"
        ),
        "*",
    )


def _collect_ids_by_rank(ranks: DataFrame) -> np.ndarray:
    return ranks.toArrow().sort_by("rank")["token_id"].to_numpy().astype("<u4")


def _encode_blocks(
    batches: Batches, rank_of: np.ndarray, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids"):
        id_bytes, byte_offsets = get_bytes_and_offsets(batch["ids"])
        ids, lengths = id_bytes.view(id_type), np.diff(byte_offsets) // id_type.itemsize
        control, data = stream_vbyte.encode(rank_of.take(ids))
        body = b"".join(
            array.tobytes()
            for array in (
                batch["doc_id"].to_numpy(),
                lengths.astype("<u4"),
                control,
                data,
            )
        )
        header = struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            batch.num_rows,
            len(ids),
            len(data),
            zlib.crc32(body),
        )
        yield pa.record_batch({"block": [header + body]})


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(join_path(folder, "tokens"))
    return files.select(F.substring_index("path", "/", -1).alias("file"), "content")


def _build_manifest(files: DataFrame, stage: Transform) -> DataFrame:
    """Compute each file's counts and token offset: its section's base offset plus its offset within the section."""

    def compute_file_stats(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file"].to_pylist(), batch["content"]):
                doc_counts, token_counts, _ = zip(
                    *_iter_blocks(memoryview(content.as_buffer()))
                )
                yield pa.record_batch(
                    {
                        "file": [name],
                        "n_documents": [sum(doc_counts)],
                        "n_tokens": [sum(token_counts)],
                    }
                )

    # Spark's output file names contain the task's partition id and a per-task file index.
    partition_id, file_index = (
        F.regexp_extract("file", r"^part-(\d+)-.*-c(\d+)\.", group).cast("long")
        for group in (1, 2)
    )
    file_stats = stage(
        files.mapInArrow(
            compute_file_stats, "file STRING, n_documents BIGINT, n_tokens BIGINT"
        )
    )
    file_stats = file_stats.withColumn(
        "section", F.floor(partition_id / _TASKS_PER_SECTION)
    )
    section_totals = file_stats.groupBy("section").agg(F.sum("n_tokens").alias("total"))
    section_offsets = section_totals.select(
        "section",
        (F.sum("total").over(Window.orderBy("section")) - F.col("total")).alias("base"),
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("section").orderBy(partition_id, file_index)
    )
    return file_stats.join(section_offsets, "section").select(
        "file",
        "n_documents",
        "n_tokens",
        (F.col("base") + running_total - F.col("n_tokens")).alias("start"),
    )


def _decode_files(
    batches: Batches, ids_by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, content in zip(batch["start"].to_pylist(), batch["content"]):
            for doc_ids, lengths, ranks in decode_file(content.as_buffer()):
                offsets = lengths_to_offsets(lengths)
                ids = binary_array(ids_by_rank.take(ranks), offsets)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": start + offsets[:-1],
                        "n_tokens": lengths,
                        "ids": ids,
                    }
                )
                start += len(ranks)
