"""Normalize leetspeak, letter spacing and repeated characters with a noisy-channel model.

Each character of an obfuscated span has a few candidate replacements, each with a channel cost.
The Viterbi algorithm finds the most likely path through this lattice given those costs and a
character language model trained on the corpus. Plain words have a single path and are skipped.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.llm.arrays import ranges
from epitally.llm.corpus import split_batches, store, select_texts
from epitally.llm.words import code_points, to_python_strings
from epitally.session import Batches, map_batches

# Maps each leetspeak symbol to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "!": "il",
    "|": "li",
    "+": "t",
    "*": "aeiou",
}
# Separators inserted between letters. The last three are invisible.
SEPARATORS = ".-_*~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH JOINER}"

# Channel costs in nats: a leetspeak substitution, a literal symbol or digit, a separator between
# single letters or between longer fragments, and a letter that is doubled or repeated further.
_LEET_COST = 1.0
_SIGN_COST = 2.0
_DIGIT_COST = 5.0
_SPACING_COST, _SPLIT_COST = 0.1, 2.0
_DOUBLING_COST, _STRETCHING_COST = 4.0, 0.1

# N-gram order of the model, with 16 bits per character. A space marks a word boundary.
ORDER, _EDGE = 4, " "
# Weight of the lower-order n-gram estimate, as a pseudocount.
_BACKOFF = 8.0
_MAX_CACHE_ENTRIES = 200_000

_SPACE, _LETTER, _LEET, _SEPARATOR = (np.uint8(1 << bit) for bit in range(4))
_CHARACTER_FLAGS = np.array(
    [
        character.isspace()
        | character.isalpha() << 1
        | (character in LEETSPEAK) << 2
        | (character in SEPARATORS) << 3
        for character in map(chr, range(1 << 16))
    ],
    np.uint8,
)


def count_character_grams(docs: DataFrame, max_grams: int = 200_000) -> dict[str, int]:
    """Count character n-grams in all unobfuscated words, counting each occurrence once.

    Keep the `max_grams` most frequent n-grams of each length. The rest drop their first character
    and back off to the next lower order, down to unigrams, which are all kept. A rare script
    therefore gets a coarser model rather than none, regardless of corpus size.
    """
    if max_grams < 1:
        raise ValueError("max_grams must be positive")
    gram = F.col("gram")
    n = F.col("n")
    gram_counts = {}
    pending = map_batches(
        select_texts(docs).select("text"), _count_grams, "gram long, n long"
    )
    for length in range(ORDER, 0, -1):
        counts, n_grams = store(
            pending.groupBy(gram).agg(F.sum(n).alias("n")), "character-grams"
        )
        limit = max_grams if length > 1 else 1 << 16
        top_grams = counts.orderBy(n.desc(), gram).limit(limit).toArrow()
        decoded = (
            top_grams["gram"].to_numpy().astype(">i8").tobytes().decode("utf-16-be")
        )
        grams = (
            decoded[end - length : end] for end in range(ORDER, len(decoded) + 1, ORDER)
        )
        gram_counts.update(zip(grams, top_grams["n"].to_pylist()))
        if n_grams <= limit:
            break
        (cutoff,) = top_grams[-1:].to_pylist()
        rare = counts.filter(
            (n < cutoff["n"]) | ((n == cutoff["n"]) & (gram > cutoff["gram"]))
        )
        pending = rare.withColumn("gram", gram.bitwiseAND((1 << 16 * (length - 1)) - 1))
    return gram_counts


def is_letter(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are letters in the Basic Multilingual Plane."""
    return _CHARACTER_FLAGS.take(codes, mode="clip") == _LETTER


class CharacterModel:
    """Interpolated n-gram model that scores a character given the preceding ones in its word."""

    def __init__(self, gram_counts: dict[str, int]):
        self._grams, self._contexts = Counter(), Counter()
        for gram, count in gram_counts.items():
            for start in range(len(gram)):
                self._grams[gram[start:]] += count
                self._contexts[gram[start:-1]] += count

    def cost(self, gram: str) -> float:
        """Return the negative log-probability of an n-gram's last character given its context."""
        probability = 1 / 256
        for start in reversed(range(ORDER)):
            smoothed_count = self._grams[gram[start:]] + _BACKOFF * probability
            probability = smoothed_count / (self._contexts[gram[start:-1]] + _BACKOFF)
        return -math.log(probability)


class Decoder:
    """Viterbi decoder for obfuscated text. Results are cached, so create one instance per task."""

    def __init__(self, model: CharacterModel):
        self._cost = lru_cache(_MAX_CACHE_ENTRIES)(model.cost)
        self._decode = lru_cache(_MAX_CACHE_ENTRIES)(self.decode)

    def restore(self, texts: pa.Array) -> list[str]:
        """Lowercase the texts and decode their obfuscated spans."""
        texts = to_python_strings(pc.utf8_lower(texts))
        codes, bounds = code_points(texts)
        starts, ends = _find_obfuscated_spans(codes)
        span_offsets = np.searchsorted(starts, bounds)
        for row in np.flatnonzero(np.diff(span_offsets)):
            spans = slice(span_offsets[row], span_offsets[row + 1])
            text = texts[row]
            parts, cursor = [], 0
            for start, end in (
                np.column_stack([starts[spans], ends[spans]]) - bounds[row]
            ).tolist():
                parts += text[cursor:start], self._decode(text[start:end])
                cursor = end
            texts[row] = "".join(parts) + text[cursor:]
        return texts

    def decode(self, span: str) -> str:
        """Return the most likely decoding of a lowercase span."""
        # Map each model context to its best path's cost and that path as a reversed linked list.
        paths: dict[str, tuple[float, tuple]] = {_EDGE * (ORDER - 1): (0.0, ())}
        for arcs in [*build_lattice(span), [(_EDGE, 0.0)]]:
            next_paths = {}
            for context, (path_cost, path) in paths.items():
                for output, channel_cost in arcs:
                    next_context, cost = self.advance(context, output)
                    cost += path_cost + channel_cost
                    if (
                        next_context not in next_paths
                        or cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = cost, (output, path)
            paths = next_paths
        ((_, (_, path)),) = paths.values()
        outputs = []
        while path:
            output, path = path
            outputs.append(output)
        return "".join(reversed(outputs))

    def advance(self, context: str, output: str) -> tuple[str, float]:
        """Return the next context and the cost of emitting `output`. Any non-letter ends a word."""
        if output.isalpha():
            return context[1:] + output, self._cost(context + output)
        if not output or context[-1] == _EDGE:
            return context, 0.0
        return _EDGE * (ORDER - 1), self._cost(context + _EDGE)


def build_lattice(span: str) -> Iterator[Sequence[tuple[str, float]]]:
    """Yield the `(output, cost)` arcs for each character. An empty output deletes the character."""
    padded = f"  {span}  "
    for position, character in enumerate(span):
        far_left, left, _, right, far_right = padded[position : position + 5]
        if character.isalpha() or character == " ":
            arcs = [(character, 0.0)]
        else:
            arcs = [(character, _DIGIT_COST if character.isdigit() else _SIGN_COST)]
            letters = LEETSPEAK.get(character, "")
            arcs += [
                (letter, _LEET_COST + math.log(len(letters))) for letter in letters
            ]
        if character == left:
            is_elongated = character in (far_left, right)
            arcs.append(("", _STRETCHING_COST if is_elongated else _DOUBLING_COST))
        elif (character == " " or character in SEPARATORS) and 0 < position < len(
            span
        ) - 1:
            is_split = far_left.isalpha() or far_right.isalpha()
            arcs.append(("", _SPLIT_COST if is_split else _SPACING_COST))
        yield arcs


def _find_obfuscated_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of possibly obfuscated spans. Text must end with a space.

    Matches tokens that mix symbols and letters, contain a tripled letter or two consecutive doubled
    letters, and sequences of three or more space-separated single letters.
    """
    padding = 5
    codes = np.pad(codes, padding, constant_values=ord("\n"))
    flags = _CHARACTER_FLAGS.take(codes, mode="clip")

    def at(values: np.ndarray, offset: int = 0) -> np.ndarray:
        return values[padding + offset : len(codes) - padding + offset]

    letter = flags == _LETTER
    leet = flags & _LEET != 0
    word_char = letter | leet
    space = codes == ord(" ")
    doubled = codes == np.roll(codes, -1)
    tripled = at(doubled) & at(doubled, 1)
    elongated = at(letter) & at(letter, 2) & (tripled | (at(doubled) & at(doubled, 2)))
    leading_leet = at(leet) & at(letter, 1)
    trailing_leet = at(leet) & at(letter, -1) & ~tripled & (at(codes) != ord("!"))
    separated = (at(flags) & _SEPARATOR != 0) & at(word_char, -1) & at(word_char, 1)
    separated &= at(letter, -1) | at(letter, 1)

    spaced = at(space, 1) & at(space, 3) & ~at(word_char, -1) & ~at(letter, 5)
    spaced &= at(word_char) & at(word_char, 2) & at(word_char, 4)
    spaced &= at(letter) | at(letter, 2) | at(letter, 4)
    is_boundary = flags == _SPACE
    for offset in (1, 3):
        at(is_boundary, offset)[spaced] = False

    matches = np.flatnonzero(
        leading_leet | trailing_leet | separated | spaced | elongated
    )
    boundaries = np.flatnonzero(is_boundary) - padding
    end_indices = np.unique(np.searchsorted(boundaries, matches))
    return boundaries[end_indices - 1] + 1, boundaries[end_indices]


def _count_grams(batches: Batches) -> Batches:
    boundary_code = np.uint16(ord(_EDGE))
    for batch in batches:
        chunk_counts = []
        for chunk in split_batches([batch]):
            codes, _ = code_points(to_python_strings(pc.utf8_lower(chunk["text"])))
            starts, ends = _find_obfuscated_spans(codes)
            letter_mask = is_letter(codes)
            letter_mask[ranges(starts, ends - starts)] = False
            symbols = np.pad(
                np.where(letter_mask, codes, boundary_code).astype("<u2"), (ORDER, 0)
            )
            letter_mask = np.pad(letter_mask, (ORDER, 0))

            grams = np.empty((len(codes), ORDER), "<u2")
            grams[:, 0], in_word = symbols[ORDER:], True
            for lag in range(1, ORDER):
                in_word = in_word & letter_mask[ORDER - lag : -lag]
                grams[:, lag] = np.where(
                    in_word, symbols[ORDER - lag : -lag], boundary_code
                )
            chunk_counts.append(np.unique(grams.view("<i8"), return_counts=True))

        grams, counts = map(np.concatenate, zip(*chunk_counts))
        grams, inverse = np.unique(grams, return_inverse=True)
        totals = pa.record_batch(
            {"gram": grams, "n": np.bincount(inverse, counts).astype(np.int64)}
        )
        yield totals.filter(grams != np.full(ORDER, boundary_code, "<u2").view("<i8"))
