"""Test token counts against the unigram model of the ``tokenizers`` library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.corpus import normalize_rows, make_edge_case_rows, documents
from tests.support import assert_rows
from tillscope.llm import queries
from tillscope.llm.chunks import get_tokenizer_path
from tillscope.llm.token_counts import UnigramCounter, count_tokens


def make_unigram_model(scores, byte_fallback):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256) if byte_fallback]
    return Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)


@pytest.fixture(scope="module")
def full_count():
    processor = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.COUNTING_MODEL)
    )
    vocabulary = [
        (processor.id_to_piece(i), processor.get_score(i))
        for i in range(len(processor))
    ]
    model = Unigram(vocabulary, processor.unk_id(), True)
    return lambda text: len(model.tokenize(processor.normalize(text)))


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.text("ab é🙂z", max_size=30), min_size=1, max_size=5),
    st.booleans(),
)
def test_counts_match_tokenizer_with_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    model = make_unigram_model(scores, byte_fallback)
    counter = UnigramCounter(scores, byte_fallback)
    expected = [len(model.tokenize(text)) for text in texts]
    assert (
        [counter.count(text) for text in texts]
        == counter.count_all(pa.array(texts)).tolist()
        == expected
    )


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert (
        UnigramCounter(scores, False).count("abcd")
        == len(make_unigram_model(scores, False).tokenize("abcd"))
        == 3
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
def test_count_tokens_handles_edge_cases_and_empty_input(spark, full_count, rows):
    result_df = count_tokens(
        documents(spark, rows), get_tokenizer_path(queries.COUNTING_MODEL)
    )
    assert_rows(
        result_df, [(doc_id, full_count(text)) for doc_id, text in normalize_rows(rows)]
    )


def test_token_counts_query_matches_reference_on_sample(
    spark, full_count, sample_folder, sample_rows
):
    assert_rows(
        queries.token_counts(spark, sample_folder),
        [(doc_id, full_count(text)) for doc_id, text in sample_rows],
    )
