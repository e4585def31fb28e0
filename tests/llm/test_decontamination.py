"""Test the containment search against a brute-force comparison of all document and benchmark item pairs."""

import random

import pyarrow.parquet as pq
import pytest
import regex

from tests.llm.corpus import (
    normalize_rows,
    make_edge_case_rows,
    documents,
    generate_prose,
)
from tests.support import assert_rows, collect_rows
from tillscope.llm import queries
from tillscope.llm.decontamination import LeakRule, find_leaks, build_leak_report

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def brute_force(rows, items, threshold=0.8):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def make_shingles(words, width):
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    tokenized_items = [
        (item_id, words, min(len(words), 5))
        for item_id, text in set(items)
        if (words := tokenize(text))
    ]
    shingled_items = [
        (item_id, width, make_shingles(words, width))
        for item_id, words, width in tokenized_items
    ]
    for doc_id, text in normalize_rows(rows):
        doc_shingles = {
            width: make_shingles(tokenize(text), width)
            for width in {width for _, width, _ in shingled_items}
        }
        for item_id, width, item_shingles in shingled_items:
            if (
                containment := len(item_shingles & doc_shingles[width])
                / len(item_shingles)
            ) >= threshold:
                yield doc_id, item_id, containment


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_finds_all_leaks_across_item_sizes_and_thresholds(spark, threshold):
    rng = random.Random(1)
    items = [
        (n, generate_prose(size, 500 + n))
        for n, size in enumerate([5, 6, 9, 14, 20, 21, 36, 37, 68, 150, 400])
    ]
    rows = []
    for doc_id in range(330):
        words = items[doc_id % len(items)][1].split()
        prefix = words[: rng.randint(len(words) // 2, len(words) + 3)]
        split_at = rng.randint(0, 2 * len(prefix))
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        *prefix[:split_at],
                        generate_prose(rng.choice([0, 30, 2_000]), doc_id),
                        *prefix[split_at:],
                    ]
                ),
            )
        )
    expected = list(brute_force(rows, items, threshold))
    assert 30 < len(expected) < 300
    leaks_df = find_leaks(
        documents(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        LeakRule(threshold=threshold),
    )
    assert_rows(leaks_df, expected)


def test_leak_report_handles_edge_case_documents_and_items(spark):
    question = "What is the capital of the state of Ohio?"
    items = [
        (1, question),
        (1, question),
        (2, question.upper()),
        (3, None),
        (4, "?!"),
        (5, "blue whale"),
        (None, generate_prose(20, 2)),
    ]
    rows = make_edge_case_rows() + [
        (
            20,
            f"{generate_prose(5_000, 9)} “WHAT is\nthe capital—of the state of OHIO” {generate_prose(5_000, 8)}",
        ),
        (21, "A blue, whale."),
        (22, "The whale is blue. What is the capital of the city?"),
    ]
    leaks = {20: (True, 2, 1, 1.0), 21: (True, 1, 5, 1.0), 4: (True, 1, None, 1.0)}
    expected = [
        (doc_id, *leaks.get(doc_id, (False, 0, None, None)))
        for doc_id, _ in normalize_rows(rows)
    ]
    assert_rows(
        build_leak_report(
            documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
        ),
        expected,
    )


def test_finds_leaks_with_document_and_item_skew(spark):
    items = [(n, generate_prose(12, n)) for n in range(5_000)]
    rows = [(0, "\n".join(text for _, text in items))] + [
        (n, f"{n} {items[7][1]}") for n in range(1, 3_000)
    ]
    leaks_df = find_leaks(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert_rows(
        leaks_df,
        [(0, n, 1.0) for n in range(5_000)] + [(n, 7, 1.0) for n in range(1, 3_000)],
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b c d e")]), ([(1, "a b c d e")], [])]
)
def test_handles_empty_input(spark, rows, items):
    assert (
        find_leaks(
            documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_folder, sample_rows):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_folder}/benchmark.parquet").to_pylist()
    ]
    contaminated_ids = {doc_id for doc_id, *_ in brute_force(sample_rows, items)}
    actual = collect_rows(
        queries.benchmark_leaks(spark, sample_folder), "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert_rows(
        actual, [(doc_id, doc_id in contaminated_ids) for doc_id, _ in sample_rows]
    )
