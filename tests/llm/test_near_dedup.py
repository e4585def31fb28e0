"""Test SimHash, the Gray code index and connected components against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import normalize_rows, make_edge_case_rows, documents
from tests.support import assert_rows
from tillscope.llm import queries
from tillscope.llm.components import EDGES_SCHEMA, connected_components
from tillscope.llm.gray_index import GrayIndex, gray_rank
from tillscope.llm.near_dedup import group_fingerprints, find_near_duplicates
from tillscope.storage import staging


def simhash(text):
    words = text.encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=4):
    component_ids = {}
    for doc_id, code in sorted(fingerprints):
        queue = [] if code in component_ids else [code]
        component_ids.setdefault(code, doc_id)
        for current in queue:
            neighbours = {
                other
                for _, other in fingerprints
                if other not in component_ids
                and (current ^ other).bit_count() <= max_distance
            }
            component_ids |= dict.fromkeys(neighbours, doc_id)
            queue += neighbours
    return [(doc_id, code, component_ids[code]) for doc_id, code in fingerprints]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def make_clustered_fingerprints(count, centres, max_bit_flips, seed):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(centres)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for _ in range(count)
    )
    return [rng.choice(centres) ^ mask for mask in flip_masks]


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(1024, dtype=np.uint64) << np.uint64(54)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_index_finds_same_cell_pairs_within_hamming_distance_once(distance):
    codes = np.array(make_clustered_fingerprints(1500, 3, 4, distance), np.uint64)
    cells = np.random.default_rng(0).geometric(0.6, len(codes))
    is_match = (np.bitwise_count(codes[:, None] ^ codes) <= distance) & (
        cells[:, None] == cells
    )
    actual = [
        sorted(pair)
        for left, right in GrayIndex(codes, cells).close_pairs(distance)
        for pair in zip(left, right)
    ]
    assert sorted(actual) == np.argwhere(np.triu(is_match, 1)).tolist()


def test_splitting_oversized_cells_preserves_components(spark):
    chain = [(1 << 4 * steps) - 1 for steps in range(8)]
    isolated_code = 0b11111 << 59
    codes = (
        make_clustered_fingerprints(300, 1, 5, 1)
        + make_clustered_fingerprints(200, 30, 5, 2)
        + chain
        + [isolated_code] * 200
    )
    fingerprints = list(enumerate(random.Random(3).sample(codes, len(codes))))
    fingerprints_df = spark.createDataFrame(
        [(doc_id, to_signed_int64(code)) for doc_id, code in fingerprints],
        "doc_id LONG, fingerprint LONG",
    )
    expected = [
        (doc_id, to_signed_int64(code), root)
        for doc_id, code, root in brute_force_components(fingerprints)
    ]
    assert_rows(group_fingerprints(fingerprints_df, cell_size=100), expected)


def test_long_shuffled_path_forms_one_component(spark):
    nodes = random.Random(4).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (1001, 1000)
    ] * 2
    with staging(spark) as stage:
        components_df = connected_components(
            spark.createDataFrame(edges, EDGES_SCHEMA), stage
        )
        assert_rows(
            components_df, [(node, 0) for node in range(1, 200)] + [(1001, 1000)]
        )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (20, "Two Words"),
        (21, "two\n words"),
        (22, "five words make a tie"),
        (23, "É"),
        (24, "é"),
    ]
    expected = brute_force_components(
        [(doc_id, simhash(text)) for doc_id, text in normalize_rows(rows)]
    )
    assert_rows(
        find_near_duplicates(documents(spark, rows)),
        [(doc_id, to_signed_int64(code), root) for doc_id, code, root in expected],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_folder, sample_rows):
    expected = brute_force_components(
        [(doc_id, simhash(text)) for doc_id, text in sample_rows]
    )
    actual_df = queries.near_duplicate_groups(spark, sample_folder)
    assert_rows(
        actual_df, [(doc_id, f"{code:016x}", root) for doc_id, code, root in expected]
    )
