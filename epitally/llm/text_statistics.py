"""Per-text character, word, line and repetition counts."""

import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa

from epitally.llm.arrays import Records, find_runs, mix_hash64
from epitally.llm.words import Words, code_points, find_words, to_python_strings

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "other_letter",
    "digit",
    "space",
    "line_break",
    "stop",
    "exclamation",
    "symbol",
    "punctuation",
    "other",
)
_LISTED_CHARACTERS = {
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "space": " \t",
    "line_break": "\n\v\f\r",
    "stop": ".,;:",
    "exclamation": "!?",
    "symbol": "#*$%&|<>",
}
# Classes for all other characters, keyed by Unicode category or its first letter.
_CATEGORIES = {
    "Lu": "upper",
    "L": "other_letter",
    "M": "other_letter",
    "N": "digit",
    "P": "punctuation",
}

REPEAT_WORDS = 5
_SHORT_WORD_BYTES = 3


def _classify_character(code: int) -> int:
    character = chr(code)
    category = unicodedata.category(character)
    matches = (
        name for name, members in _LISTED_CHARACTERS.items() if character in members
    )
    name = (
        next(matches, None)
        or _CATEGORIES.get(category)
        or _CATEGORIES.get(category[0], "other")
    )
    return CHARACTER_CLASSES.index(name)


_LATIN_CLASSES = np.array([_classify_character(code) for code in range(256)], np.uint8)


def character_histograms(texts: pa.Array) -> np.ndarray:
    """Return one row per text, with its character count for each of `CHARACTER_CLASSES`."""
    codes, bounds = code_points(to_python_strings(texts))
    classes = _LATIN_CLASSES.take(codes, mode="clip")
    non_latin1 = np.flatnonzero(codes >= len(_LATIN_CLASSES))
    distinct, inverse = np.unique(codes[non_latin1], return_inverse=True)
    classes[non_latin1] = np.array(
        [_classify_character(code) for code in distinct.tolist()], np.uint8
    )[inverse]
    n_classes = len(CHARACTER_CLASSES)
    return np.array(
        [
            np.bincount(classes[a : b - 1], minlength=n_classes)
            for a, b in pairwise(bounds)
        ]
    )


def compute_text_counts(texts: pa.Array) -> Records:
    """Compute per-text counts for a non-empty array. Words are split on ASCII whitespace."""
    words = find_words(texts)
    histograms = character_histograms(texts)
    class_counts = dict(zip(CHARACTER_CLASSES, histograms.T))
    rows = words.rows

    def count_per_text(selection: np.ndarray) -> np.ndarray:
        return np.bincount(rows[selection], minlength=len(texts))

    lines = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in to_python_strings(texts.cast(pa.binary()))
    ]
    return {
        "characters": histograms,
        "n_words": words.counts,
        "word_chars": histograms.sum(axis=1)
        - class_counts["space"]
        - class_counts["line_break"],
        "n_symbols": class_counts["symbol"].copy(),
        "n_short_words": count_per_text(words.n_bytes <= _SHORT_WORD_BYTES),
        "n_echoed_words": words.counts
        - count_per_text(find_runs(rows, words.hashes)[0]),
        "n_repeat_words": count_per_text(_repeated_window_mask(words)),
        "n_lines": np.array([len(text_lines) for text_lines in lines]),
        "n_dup_lines": np.array(
            [len(text_lines) - len(set(text_lines)) for text_lines in lines]
        ),
    }


def _repeated_window_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in its text."""
    rows, starts = words.windows(REPEAT_WORDS)
    keys = (
        words.window_hashes(REPEAT_WORDS, starts)
        + mix_hash64(np.arange(len(words.counts)))[rows]
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WORDS):
        mask[repeated_starts + offset] = True
    return mask
