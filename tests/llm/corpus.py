"""Builders for small test corpora. All text is synthetic."""

import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillscope.llm.chunks import get_tokenizer_path

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """
    block bucket chain component_id document fingerprint group head ids item_id keep_id kept key n_words node
    overflow page piece_id row score shard slot start text_hash words
""".split()

_SYLLABLES = "ba co di fen gra hol ju ka lem mo nu pra qué ri sol tu vä wen".split()
_FUNCTION_WORDS = "the of and to in is it as on by".split()


def generate_prose(num_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words, starts_sentence = [], True
    for _ in range(num_words):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else pseudo_word
        punctuation = rng.choices(["", ",", "."], [85, 6, 9])[0]
        words.append((word.capitalize() if starts_sentence else word) + punctuation)
        starts_sentence = punctuation == "."
    return " ".join(words)


def junk(seed: int) -> str:
    """Generate low-quality text using one of four corruption patterns, selected by ``seed``."""
    words = generate_prose(60 + seed % 90, seed).split()
    return [
        " ".join(f"{word}~~~" for word in words),
        " ".join(f"{word.upper()}!" for word in words),
        " > ".join(words),
        " ".join(word for word in words[:8] for _ in range(12)),
    ][seed % 4]


def abuse(seed: int) -> str:
    """Generate synthetic toxic text by appending an insult to prose."""
    return f"{generate_prose(80, seed)} You stupid idiot, you worthless moron."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(name: str, text: str) -> np.ndarray:
    """Tokenize the full text in a single call and append the end-of-text token ID."""
    return np.array(
        [*_load_tokenizer(name).encode(text, add_special_tokens=False).ids, 0], "<u4"
    )


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, empty and very long texts, duplicate texts and rows, extreme IDs and unusual characters."""
    return [
        (-(2**63), generate_prose(70, 1)),
        (-5, None),
        (0, ""),
        (1, " \t\r\n\v\f"),
        (2, "one"),
        (3, generate_prose(70, 1)),
        (4, generate_prose(60, 2)),
        (4, generate_prose(60, 2)),
        (
            5,
            "Ünï\N{NO-BREAK SPACE} code 🙂🙂 日本語。\N{IDEOGRAPHIC SPACE} ΟΔΟΣ, İ e\N{COMBINING ACUTE ACCENT}. \x00 \x1c x",
        ),
        (
            6,
            "It's   <|endoftext|> we'll\n\n  see.,;  "
            + chr(0xFFFF)
            + " 1,234.5 !\x85 end ",
        ),
        (7, "x" * 30_000),
        (8, "again " * 3_000),
        (9, generate_prose(40_000, 3)),
        (None, generate_prose(70, 4)),
        (2**63 - 1, generate_prose(55, 5)),
    ]


def normalize_rows(rows: list[tuple]) -> list[tuple]:
    """Drop rows with a null ``doc_id`` and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None]


def documents(spark, rows: list[tuple], partitions: int = 2):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding a null ``lang`` and ``CONFLICTING_COLUMNS``."""
    table = pa.table(
        {
            "lang": pa.nulls(len(rows), pa.string()),
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "source": pa.array(
                [row[2] if len(row) > 2 else None for row in rows], pa.string()
            ),
            **{
                name: pa.array(["extra"] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )
    return spark.createDataFrame(table).repartition(partitions)
