"""Queries that run each operator with its production settings on a folder's ``documents`` table.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.chunks import get_tokenizer_path
from tillscope.llm.decontamination import build_leak_report
from tillscope.llm.documents import select_texts
from tillscope.llm.exact_dedup import HashIndex
from tillscope.llm.near_dedup import find_near_duplicates
from tillscope.llm.packing import pack_documents
from tillscope.llm.quality import QualityClassifier, key_labels_by_text
from tillscope.llm.sharding import write_shards
from tillscope.llm.substring_dedup import remove_duplicate_substrings
from tillscope.llm.token_counts import count_tokens
from tillscope.llm.token_files import read_tokens, write_tokens
from tillscope.sources.tables import read_table, table_path
from tillscope.storage import exists, make_unique_path

PACKING_TOKENIZER = "word_bpe_49k.json"
FILE_TOKENIZER = "byte_bpe_50k.json"
COUNTING_MODEL = "piece_bpe_32k.model"
SHARDS = range(64)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a hash of the remaining text."""
    deduplicated = remove_duplicate_substrings(_read_documents(spark, folder))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicates(_read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to 64 shards and return each one's slot, shard and stored text size in bytes."""
    sharded = write_shards(
        _read_documents(spark, folder), make_unique_path(spark, "shards"), SHARDS
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return sharded.select("doc_id", "slot", "shard", n_bytes.alias("n_bytes"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return placed_pieces(_read_documents(spark, folder)).drop("ids")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unigram token count of each document."""
    return count_tokens(
        _read_documents(spark, folder), get_tokenizer_path(COUNTING_MODEL)
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token files, read them back and return each document's position and checksum."""
    output_path = make_unique_path(spark, "tokens")
    write_tokens(
        _read_documents(spark, folder), output_path, get_tokenizer_path(FILE_TOKENIZER)
    )
    return read_tokens(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains an item from the folder's ``benchmark`` table, and which one."""
    return build_leak_report(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality classifier fitted on the same corpus."""
    docs = _read_documents(spark, folder)
    return fit_quality_classifier(docs, folder).score(docs)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each document, the highest ``doc_id`` with identical text, the group size and the text hash."""
    texts = select_texts(_read_documents(spark, folder)).withColumn(
        "text_sha256", F.sha2("text", 256)
    )
    groups = HashIndex.build(texts, make_unique_path(spark, "hash-index")).groups()
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", "document.text_sha256"
    )


def placed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return the :func:`packed_pieces` columns followed by each piece's token ``ids``."""
    packing = pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))
    pieces = packing.pieces.withColumn("ids_crc32", F.crc32("ids")).join(
        packing.places, "piece_id"
    )
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def fit_quality_classifier(docs: DataFrame, folder: str) -> QualityClassifier:
    """Fit a quality classifier on ``docs``.

    The prose dimension is trained on heuristics only. Word lists cannot cover every abusive term, so if
    the folder has a ``labels`` table, its ``toxic`` flags supplement the civility labelling functions.
    """
    spark, manual_labels = docs.sparkSession, None
    if exists(spark, table_path(folder, "labels")):
        civility_labels = read_table(spark, folder, "labels").select(
            "doc_id", (F.col("toxic") == 0).alias("civility")
        )
        manual_labels = key_labels_by_text(
            _read_documents(spark, folder), civility_labels
        )
    return QualityClassifier.fit(docs, manual_labels)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")
