"""Feature extraction for the quality classifier: counts for labelling functions, hashed features for scorers."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.arrays import segment_ids, run_start_mask, translate
from tillscope.llm.linear_scorer import Features
from tillscope.llm.words import ALPHANUMERIC, Words

# Common abusive terms in English: nouns (insults) and adjectives (contempt).
INSULT_TERMS = """
    asshole bastard bitch clown coward cretin dumbass freak halfwit idiot imbecile jerk loser lowlife moron
    scum scumbag trash vermin
""".split()
CONTEMPT_TERMS = """
    brainless contemptible despicable disgusting dumb idiotic loathsome moronic pathetic repulsive stupid
    vile worthless
""".split()

SIGNALS = (
    "n_words",
    "n_characters",
    "n_capitals",
    "n_symbols",
    "n_digits",
    "n_odd_words",
    "n_short_words",
    "n_sentence_ends",
    "n_echoes",
    "n_repeated_pairs",
    "n_insults",
    "n_contempt",
)

_BLANK, _LOWER, _UPPER, _DIGIT, _STOP, _MARK, _SYMBOL = range(7)
_CHAR_CLASS_MEMBERS = {
    _BLANK: string.whitespace,
    _LOWER: string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _STOP: ".?",
    _MARK: ",;:'\"()-",
}
# Character class of each byte value. Non-ASCII bytes are treated as lowercase letters.
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in _CHAR_CLASS_MEMBERS.items()
                if chr(byte) in chars
            ),
            _SYMBOL,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 7
_STEM_BYTES = 6
# Shape counts are normalised per sentence and term counts per page, so informative values are close to 1.
_SENTENCE_WORDS = 20
_PAGE_WORDS = 300
# Additive smoothing: ratios assume this many extra ordinary words per text, so short texts are not outliers.
SMOOTHING_WORDS = 10


def compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-text counts, keyed by the names in ``SIGNALS``.

    ``n_odd_words`` counts words that start or end with a symbol, ``n_echoes`` counts words identical to
    the previous word, and ``n_repeated_pairs`` counts bigrams that occurred earlier in the same text.
    """
    words, terms = Words(texts), _extract_terms(texts)
    classes = translate(words.data, _CHAR_CLASS_BY_BYTE)
    first_class = classes[words.starts]
    last_class = classes[words.ends - 1]
    is_short = (words.ends - words.starts <= _SHORT_WORD_BYTES) & (last_class == _LOWER)
    bigrams = Features.count(words.window_hashes(2), words.window_counts(2))
    term_hashes = terms.hashes()
    return {
        "n_words": words.counts,
        "n_characters": np.diff(words.byte_offsets)
        - _count_flags_per_text(classes == _BLANK, words.byte_offsets),
        "n_capitals": _count_flags_per_text(classes == _UPPER, words.byte_offsets),
        "n_symbols": _count_flags_per_text(classes == _SYMBOL, words.byte_offsets),
        "n_digits": _count_flags_per_text(classes == _DIGIT, words.byte_offsets),
        "n_odd_words": _count_flags_per_text(
            (first_class == _SYMBOL) | (last_class == _SYMBOL), words.offsets
        ),
        "n_short_words": _count_flags_per_text(is_short, words.offsets),
        "n_sentence_ends": _count_flags_per_text(last_class == _STOP, words.offsets),
        "n_echoes": _count_flags_per_text(
            _flag_consecutive_repeats(words), words.offsets
        ),
        "n_repeated_pairs": words.window_counts(2)
        - np.bincount(bigrams.rows, minlength=len(texts)),
        "n_insults": _count_flags_per_text(
            np.isin(term_hashes, _extract_terms(pa.array(INSULT_TERMS)).hashes()),
            terms.offsets,
        ),
        "n_contempt": _count_flags_per_text(
            np.isin(term_hashes, _extract_terms(pa.array(CONTEMPT_TERMS)).hashes()),
            terms.offsets,
        ),
    }


def shape_features(texts: pa.Array) -> Features:
    """Compute each text's word shape frequencies, which are independent of language and topic.

    A shape is a word's length bucket and its first and last byte classes. Consecutive repeats share one shape.
    """
    words = Words(texts)
    lengths = words.ends - words.starts
    length_bucket = (lengths > _SHORT_WORD_BYTES).astype(np.int64) + (
        lengths >= _LONG_WORD_BYTES
    )
    first_class, last_class = (
        translate(words.data[idx], _CHAR_CLASS_BY_BYTE)
        for idx in (words.starts, words.ends - 1)
    )
    counts = Features.count(
        np.where(
            _flag_consecutive_repeats(words),
            0,
            (length_bucket * 8 + first_class) * 8 + last_class,
        ),
        words.counts,
    )
    return counts._replace(
        values=_SENTENCE_WORDS
        * counts.values
        / (words.counts + SMOOTHING_WORDS)[counts.rows]
    )


def term_features(texts: pa.Array) -> Features:
    """Compute each text's log-scaled term and stem frequencies.

    A stem is a fixed-length prefix of a term, which groups its inflected forms.
    """
    terms = _extract_terms(texts)
    counts = Features.count(
        np.column_stack([terms.hashes(), terms.prefixes(_STEM_BYTES)]).ravel(),
        2 * terms.counts,
    )
    per_page = counts.values * (_PAGE_WORDS / (terms.counts + _PAGE_WORDS))[counts.rows]
    return counts._replace(values=2 * np.log1p(per_page))


def _extract_terms(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), ALPHANUMERIC)


def _flag_consecutive_repeats(words: Words) -> np.ndarray:
    return ~run_start_mask(words.hashes(), segment_ids(words.counts))


def _count_flags_per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
