"""Encode text into token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from tillscope.llm.arrays import (
    Batches,
    make_byte_mask,
    list_array,
    slice_batches,
    translate,
)
from tillscope.llm.chunks import ChunkCache, split_into_chunks, slice_for_lookup

_IS_BLANK = make_byte_mask(b" \n")
_IS_PUNCTUATION = make_byte_mask(b".,;:!?")
_IS_LETTER = make_byte_mask(bytes(code for code in range(128) if chr(code).isalpha()))
_SPACES = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
# Whether a byte can be the last or second-to-last byte of a whitespace character.
_IS_ASCII_SPACE = make_byte_mask(
    bytes(space[0] for space in _SPACES if len(space) == 1)
)
_IS_INSIDE_MULTIBYTE_SPACE = make_byte_mask(
    bytes(space[-2] for space in _SPACES if len(space) > 1)
)

# A Unicode noncharacter, registered as a token so that one call can encode many chunks independently.
_SEPARATOR = chr(0xFFFF)
_BYTES_PER_CALL = 1 << 16
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_LATIN = "".join(
    chr(code) for code in (*range(0x80), *range(0xC0, 0x100)) if chr(code).isalpha()
)
_PLAIN_WORD = f"^ [{_LATIN}]+$"
# Covers every kind of chunk boundary. Chunking is disabled for tokenizers that merge across any of them.
_PROBE_TEXT = "It's one, two.  Three:\n\n4 e.g. U.S.A.\nWhy? a;b no!\n x.y été (in New York) of the end.\n"


class Encoder:
    """Encodes texts as the tokenizer does with ``add_special_tokens=False``, and appends ``end_id`` to each.

    The tokenizer file is read on the driver and serialized with the tasks, so executors need no local copy.
    """

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.id_count = max(end_id, *tokenizer.get_vocab().values()) + 1
        self._definition = tokenizer.to_str()
        self._can_cut = _supports_chunking(tokenizer)
        self._spelling = _spelling(tokenizer) if self._can_cut else None

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the ``doc_id`` values, flattened token ids and document offsets for each slice of rows."""
        cache = None
        for batch in slice_for_lookup(batches):
            cache = cache or ChunkCache(_ChunkEncoder(self._definition, self._spelling))
            chunks, chunk_offsets = split_into_chunks(
                batch["text"], _find_word_ends if self._can_cut else _no_split_points
            )
            ids_by_chunk = cache(chunks)
            offsets = ids_by_chunk.offsets.to_numpy()[chunk_offsets].astype(np.int64)
            ids = np.insert(ids_by_chunk.values.to_numpy(), offsets[1:], self.end_id)
            yield batch["doc_id"].to_numpy(), ids, offsets + np.arange(len(offsets))


class _ChunkEncoder:
    """Encodes an array of chunks into one list of token ids per chunk."""

    def __init__(
        self, definition: str, translation_table: dict[int, str] | None
    ) -> None:
        self._definition = definition
        self._spelling = translation_table
        self._unchanged = None
        self._separating = Tokenizer.from_str(definition)
        self._separating.add_tokens([AddedToken(_SEPARATOR, normalized=False)])

    def __call__(self, chunks: pa.Array) -> pa.Array:
        is_word = np.asarray(pc.match_substring_regex(chunks, _PLAIN_WORD)) & (
            self._spelling is not None
        )
        word_idx = np.flatnonzero(is_word)
        other_idx = np.flatnonzero(~is_word)
        encoded = [
            *map(self._spelled, _batch_chunks(chunks.take(word_idx))),
            *map(self._together, _batch_chunks(chunks.take(other_idx))),
        ]
        return pa.concat_arrays([pa.array([], _TOKEN_IDS_TYPE), *encoded]).take(
            np.argsort(np.append(word_idx, other_idx), kind="stable")
        )

    def _spelled(self, words: list[str]) -> pa.Array:
        return pa.array(
            _encode_words(self._separating, self._spelling, words), _TOKEN_IDS_TYPE
        )

    def _together(self, chunks: list[str]) -> pa.Array:
        joined_text = _SEPARATOR.join(["", *chunks, ""])
        if joined_text.count(_SEPARATOR) > len(chunks) + 1:
            self._unchanged = self._unchanged or Tokenizer.from_str(self._definition)
            return pa.array(
                [_ids(self._unchanged, chunk) for chunk in chunks], _TOKEN_IDS_TYPE
            )
        ids = np.array(_ids(self._separating, joined_text), np.uint32)
        separator_idx = np.flatnonzero(ids == self._separating.token_to_id(_SEPARATOR))
        return list_array(
            np.delete(ids, separator_idx), separator_idx - np.arange(len(separator_idx))
        )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    # A single-item batch runs on the task's own core and skips the offsets that ``encode`` would compute.
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _batch_chunks(chunks: pa.Array) -> Iterator[list[str]]:
    for batch in slice_batches(
        [pa.record_batch({"text": chunks})], size=_BYTES_PER_CALL
    ):
        yield batch["text"].to_numpy(zero_copy_only=False).tolist()


def _encode_words(
    tokenizer: Tokenizer, translation_table: dict[int, str], words: list[str]
) -> list[list[int]]:
    """Encode plain words directly with the model, skipping the much slower normalization and pre-tokenization."""
    tokenize = tokenizer.model.tokenize
    return [
        [token.id for token in tokenize(word.translate(translation_table))]
        for word in words
    ]


def _spelling(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Build a translation table from the space and Latin letters to the model's input characters.

    Returns None unless plain words reach the model as a single pre-token. This is checked on every
    letter pair and on every word in the added tokens, normalizer and pre-tokenizer config.
    """
    if tokenizer.pre_tokenizer is None:
        return None

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    space_prefix = "".join(pre_tokenize(" a"))[:-1]
    letter_map = {
        letter: "".join(pre_tokenize(f" {letter}")).removeprefix(space_prefix)
        for letter in _LATIN
    }
    translation_table = str.maketrans({" ": space_prefix, **letter_map})
    definition = json.loads(tokenizer.to_str())
    rules = str(
        [
            definition[section]
            for section in ("added_tokens", "normalizer", "pre_tokenizer")
        ]
    )
    letter_pairs = "".join(first + second for first in _LATIN for second in _LATIN)
    words = [
        f" {word}"
        for word in (*_LATIN, letter_pairs, *re.findall(f"[{_LATIN}]+", rules))
    ]
    if any(pre_tokenize(word) != [word.translate(translation_table)] for word in words):
        return None
    return (
        translation_table
        if _encode_words(tokenizer, translation_table, words)
        == [_ids(tokenizer, word) for word in words]
        else None
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte positions where a whitespace run starts or punctuation follows an ASCII letter."""
    candidates = np.flatnonzero(translate(data, _IS_BLANK | _IS_PUNCTUATION)[2:]) + 2
    prev_bytes = data[candidates - 1]
    after_space = translate(prev_bytes, _IS_ASCII_SPACE) | translate(
        data[candidates - 2], _IS_INSIDE_MULTIBYTE_SPACE
    )
    return candidates[
        np.where(
            translate(data[candidates], _IS_BLANK),
            ~after_space,
            translate(prev_bytes, _IS_LETTER),
        )
    ]


def _no_split_points(_: np.ndarray) -> np.ndarray:
    return np.empty(0, np.int64)


def _supports_chunking(tokenizer: Tokenizer) -> bool:
    text = " ".join(
        [
            _PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            "end",
        ]
    )
    chunks, _ = split_into_chunks(pa.array([text]), _find_word_ends)
    return [
        token_id for chunk in chunks.to_pylist() for token_id in _ids(tokenizer, chunk)
    ] == _ids(tokenizer, text)
