"""Test encoding against the reference tokenizer, and lossless round trips through token files."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import (
    normalize_rows,
    make_edge_case_rows,
    documents,
    generate_prose,
    reference_token_ids,
)
from tests.support import assert_rows, collect_rows
from tillscope.llm import chunks, encoding, queries, stream_vbyte
from tillscope.llm.chunks import get_tokenizer_path
from tillscope.llm.encoding import Encoder
from tillscope.llm.token_files import decode_file, read_tokens, write_tokens

EDGE_CASE_FRAGMENTS = [
    *"aS1 \n\t.,!'é\xa0\x85\x1c»Σ🙂日",
    "\N{EM SPACE}",
    "\N{COMBINING ACUTE ACCENT}",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def encode_batches(encoder, *text_batches):
    batches = [
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
        for texts in text_batches
    ]
    return [
        tokens.tolist()
        for _, ids, offsets in encoder.encode(batches)
        for tokens in np.split(ids, offsets[1:-1])
    ]


def expected_stored_rows(rows):
    encodings = sorted(
        (doc_id, reference_token_ids(queries.FILE_TOKENIZER, text).tobytes())
        for doc_id, text in normalize_rows(rows)
    )
    offsets = accumulate((len(ids) // 4 for _, ids in encodings), initial=0)
    return [
        (doc_id, offset, len(ids) // 4, ids)
        for (doc_id, ids), offset in zip(encodings, offsets)
    ]


@pytest.mark.parametrize("name", [queries.FILE_TOKENIZER, queries.PACKING_TOKENIZER])
def test_chunked_encoding_matches_full_text_encoding_on_cache_overflow(
    name, monkeypatch
):
    monkeypatch.setattr(chunks, "_MEMO_BYTES", 2_000)
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(EDGE_CASE_FRAGMENTS, rng.integers(0, 12)))
        for _ in range(6_000)
    ]
    actual = encode_batches(
        Encoder(get_tokenizer_path(name), 0), texts[:3_000], texts[3_000:]
    )
    assert actual == [reference_token_ids(name, text).tolist() for text in texts]


@pytest.mark.parametrize("name", [queries.FILE_TOKENIZER, queries.PACKING_TOKENIZER])
def test_plain_words_bypass_full_tokenizer_pipeline(name, monkeypatch):
    encoder = Encoder(get_tokenizer_path(name), 0)
    lines = []
    original_fn = encoding._ids
    monkeypatch.setattr(
        encoding,
        "_ids",
        lambda tokenizer, line: lines.append(line) or original_fn(tokenizer, line),
    )
    text = " Several unremarkable WÖRTER İstanbul été ΟΔΟΣ Straße"
    assert encode_batches(encoder, [text]) == [reference_token_ids(name, text).tolist()]
    assert [line.replace(encoding._SEPARATOR, "") for line in lines] == [
        " İstanbul ΟΔΟΣ"
    ]


@pytest.mark.parametrize("rule", ["added word", "replaced word"])
def test_encoder_respects_added_tokens_and_custom_normalizers(tmp_path, rule):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.FILE_TOKENIZER))
    if rule == "added word":
        tokenizer.add_tokens(["tillscope"])
    else:
        tokenizer.normalizer = normalizers.Replace("colour", "color")
    tokenizer.save(str(tmp_path / "changed.json"))
    text = "The colours of tillscope"
    assert encode_batches(Encoder(str(tmp_path / "changed.json"), 7), [text]) == [
        [*tokenizer.encode(text).ids, 7]
    ]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.FILE_TOKENIZER))
    tokenizer.pre_tokenizer.add_prefix_space = True
    tokenizer.save(str(tmp_path / "prefixed.json"))
    text = "One, two.\nThree"
    assert encode_batches(Encoder(str(tmp_path / "prefixed.json"), 7), [text]) == [
        [*tokenizer.encode(text).ids, 7]
    ]


def test_stream_vbyte_encodes_known_values():
    control, data = stream_vbyte.encode(np.array([255, 256, 65_536, 2**24, 7]))
    assert control.tobytes() == bytes([0b11_10_01_00, 0])
    assert data.tobytes() == bytes([255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7, 0, 0, 0])


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trips_uint32_values(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


def test_edge_case_rows_round_trip_through_multiple_files(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_edge_case_rows() + [
        (1_000 - n, generate_prose(90_000 if n in (3, 4) else n, n)) for n in range(100)
    ]
    output_dir = tmp_path / "corpus"
    write_tokens(
        documents(spark, rows),
        str(output_dir),
        get_tokenizer_path(queries.FILE_TOKENIZER),
        blocks_per_file=1,
    )
    expected = expected_stored_rows(rows)
    assert sorted(collect_rows(read_tokens(spark, str(output_dir)))) == expected

    file_contents = [
        path.read_bytes() for path in sorted((output_dir / "tokens").glob("part-*"))
    ]
    assert len(file_contents) > 8
    assert [
        doc_id
        for data in file_contents
        for doc_ids, _, _ in decode_file(data)
        for doc_id in doc_ids
    ] == [row[0] for row in expected]
    assert sum(map(len, file_contents)) < 1.5 * sum(row[2] for row in expected)

    counts = Counter(
        np.frombuffer(b"".join(row[3] for row in expected), "<u4").tolist()
    )
    by_frequency = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))
    assert_rows(
        spark.read.parquet(str(output_dir / "ranks.parquet")),
        [(rank, *entry) for rank, entry in enumerate(by_frequency)],
    )

    # Deliberately corrupt one byte.
    corrupted = file_contents[0][:-2] + bytes([file_contents[0][-2] ^ 1]) + b"\n"
    with pytest.raises(ValueError, match="damaged"):
        list(decode_file(corrupted))


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tokens(
        documents(spark, []),
        str(tmp_path / "corpus"),
        get_tokenizer_path(queries.FILE_TOKENIZER),
    )
    assert read_tokens(spark, str(tmp_path / "corpus")).collect() == []


def test_stored_tokens_query_matches_reference_on_sample(
    spark, sample_folder, sample_rows
):
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_stored_rows(sample_rows)
    ]
    assert_rows(queries.stored_tokens(spark, sample_folder), expected)
