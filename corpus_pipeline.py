"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
Every stage except the last filters rows and leaves all columns unchanged. Rows with a null ``doc_id``
are dropped, null text is treated as an empty string, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillscope.llm.decontamination import drop_leaks
from tillscope.llm.exact_dedup import drop_exact_duplicates
from tillscope.llm.near_dedup import MAX_DISTANCE, SHINGLE_WORDS, drop_near_duplicates
from tillscope.llm.queries import fit_quality_classifier, placed_pieces
from tillscope.session import build_session
from tillscope.sources.tables import read_table
from tillscope.storage import materialize, publishing_job, staging


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on ``docs`` and drop documents that are low quality, toxic or have no words."""
    return fit_quality_classifier(docs, sf_dir).drop_rejected(docs)


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest ``doc_id`` even if that row is itself duplicated."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its placement and token IDs."""
    return placed_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor only
    requires recomputing the current stage.
    """
    *filter_stages, (_, final_transform) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with staging(spark, "zstd") as stage:
        for _, transform in filter_stages:
            with publishing_job():
                docs = stage(transform(spark, docs, sf_dir))
        return materialize(final_transform(spark, docs, sf_dir), "zstd")


def main() -> None:
    """Run the pipeline and write the packed pieces in training order (by sequence and offset within each file)."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="folder with the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the Parquet files"
    )
    args = parser.parse_args()
    packed_df = run(build_session(), args.input).repartition("sequence_id")
    packed_df.sortWithinPartitions("sequence_id", "offset").write.parquet(args.output)


if __name__ == "__main__":
    main()
