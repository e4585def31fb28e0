"""Test best-fit placement against a reference implementation, and packed sequences against direct tokenization."""

import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpus import (
    normalize_rows,
    make_edge_case_rows,
    documents,
    reference_token_ids,
)
from tests.support import assert_rows, collect_rows
from tillscope.llm import queries
from tillscope.llm.chunks import get_tokenizer_path
from tillscope.llm.packing import BestFit, dot_product, pack_documents, residual_norm


def split_into_pieces(rows, max_tokens):
    for doc_id, text in normalize_rows(rows):
        token_ids = reference_token_ids(queries.PACKING_TOKENIZER, text)
        for piece_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            yield doc_id, piece_index, start, len(
                token_ids[start : start + max_tokens]
            ), token_ids[start : start + max_tokens].tobytes()


def reference_best_fit(lengths, limits, weights, cost_term):
    remaining_capacity = []
    for length in lengths:
        demand = (length, 1, length**2)
        candidates = [
            index
            for index, capacity in enumerate(remaining_capacity)
            if all(free >= required for free, required in zip(capacity, demand))
        ]

        def compute_cost(index):
            dimensions = zip(weights, remaining_capacity[index], demand, limits)
            return sum(
                weight * cost_term(free / limit, required / limit)
                for weight, free, required, limit in dimensions
            )

        best_index = min(candidates, key=compute_cost, default=len(remaining_capacity))
        remaining_capacity += [limits] * (best_index == len(remaining_capacity))
        yield best_index, limits[0] - remaining_capacity[best_index][0]
        remaining_capacity[best_index] = tuple(
            free - required
            for free, required in zip(remaining_capacity[best_index], demand)
        )


@pytest.mark.parametrize(
    "rule, term",
    [
        (residual_norm, lambda free, required: (free - required) ** 2),
        (dot_product, lambda free, required: free * required),
    ],
)
@pytest.mark.parametrize(
    "limits", [(128, 64, 16_384), (128, 2, 16_384), (128, 8, 4_096)]
)
def test_best_fit_matches_reference_and_respects_capacities(rule, term, limits):
    best_fit = BestFit(*limits, rule, (1.0, 0.5, 0.25))
    lengths = np.sort(
        np.random.default_rng(0).integers(1, best_fit.piece_tokens + 1, 300)
    )[::-1]
    sequence_ids, offsets = best_fit.place(lengths)
    assert list(zip(sequence_ids, offsets)) == list(
        reference_best_fit(lengths.tolist(), limits, best_fit.weights, term)
    )
    for power, limit in zip((1, 0, 2), limits):
        assert np.bincount(sequence_ids, lengths**power).max() <= limit


def test_capacities_must_be_positive():
    with pytest.raises(ValueError):
        BestFit(documents=0)


def test_packs_each_piece_of_edge_case_rows_exactly_once(spark):
    rows = make_edge_case_rows() + [
        (20 + n, "a " * count) for n, count in enumerate([510, 511, 512, 1023])
    ]
    best_fit = BestFit(tokens=512, documents=3)
    packing = pack_documents(
        documents(spark, rows),
        get_tokenizer_path(queries.PACKING_TOKENIZER),
        fit=best_fit,
        pieces_per_task=100,
    )
    expected = list(split_into_pieces(rows, 512))
    assert_rows(packing.pieces.drop("piece_id"), expected)
    unpacked = []
    for _, n_tokens, token_bytes, doc_ids, lengths in collect_rows(packing.sequences()):
        assert len(token_bytes) // 4 == n_tokens <= 512 and len(doc_ids) <= 3
        end_offsets = accumulate(lengths)
        unpacked += [
            (doc_id, token_bytes[4 * (end - length) : 4 * end])
            for doc_id, length, end in zip(doc_ids, lengths, end_offsets)
        ]
    assert_rows(unpacked, [(row[0], row[-1]) for row in expected])


def test_handles_empty_input(spark):
    assert queries.placed_pieces(documents(spark, [])).collect() == []


def test_query_packs_contiguously_with_near_optimal_sequence_count(
    spark, sample_folder, sample_rows
):
    actual = collect_rows(queries.packed_pieces(spark, sample_folder))
    assert_rows(
        [row[:5] for row in actual],
        [
            (*row, zlib.crc32(token_bytes))
            for *row, token_bytes in split_into_pieces(sample_rows, 2048)
        ],
    )
    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[-1]):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.005 * math.ceil(
        sum(sequence_lengths.values()) / 2048
    )
