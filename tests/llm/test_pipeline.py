"""Test that each pipeline stage removes exactly the bad records injected for it."""

import corpus_pipeline
from tests.llm.corpus import abuse, documents, junk, generate_prose
from tests.support import assert_rows, collect_rows

BENCHMARK_QUESTION = generate_prose(30, 999)


def write_inputs(spark, input_dir, rows):
    documents(spark, rows).write.parquet(str(input_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_QUESTION), (2, None)], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(str(input_dir / "benchmark.parquet"))


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, generate_prose(60 + 5 * n, n)) for n in range(40)] + [
        (40, generate_prose(30_000, 40))
    ]
    toxic_rows = [(n, abuse(n)) for n in range(120, 128)]
    bad_rows_by_stage = [
        [(100 + n, junk(n)) for n in range(12)]
        + toxic_rows
        + [(130, None), (131, " "), (None, generate_prose(70, 132))],
        [(-1, clean_rows[5][1]), clean_rows[6]],
        [
            (200, clean_rows[7][1].replace(" ", "\n", 3)),
            (201, clean_rows[40][1] + " more"),
        ],
        [
            (
                300,
                f"{generate_prose(400, 300)} {BENCHMARK_QUESTION.lower()} {generate_prose(400, 301)}",
            )
        ],
    ]
    write_inputs(spark, tmp_path, sum(bad_rows_by_stage, clean_rows))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for stage_no, (name, transform) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        transform(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        expected_df = documents(spark, sum(bad_rows_by_stage[stage_no:], clean_rows))
        assert docs.dtypes == expected_df.dtypes
        assert_rows(docs.select("doc_id"), expected_df.select("doc_id"))
        assert_rows(docs, expected_df)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {doc_id for doc_id, in collect_rows(packed_df, "doc_id")} == set(
        dict(clean_rows)
    )
    assert_rows(packed_df, corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)))


def test_handles_empty_input(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    ]
    assert packed_df.collect() == []
