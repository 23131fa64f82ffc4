"""Rule-based quality filtering by the distance between documents and language profiles.

Each document is compared with each language by the Jensen-Shannon distance of two histograms: one
of character classes, and one of the language's most frequent words plus a bin for all other words.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm.arrays import lookup_sorted
from epitally.llm.corpus import split_batches, store, select_texts, sanitized_text
from epitally.llm.text_statistics import character_histograms, compute_text_counts
from epitally.llm.words import Words, hash_runs, text_bytes
from epitally.operators.joins import join_null_safe
from epitally.session import Batches, map_batches

_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_VERDICTS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", *_BASE_COUNTS), pa.int64()),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "closest_lang": pa.string(),
        "character_distance": pa.float64(),
        "word_distance": pa.float64(),
    }
)
# Values of the `kind` column, which identifies what each row of the corpus counts measures.
_CLASS, _WORD, _ALL_WORDS = range(3)
# Number of bins for the square root of each character class's proportion of a text.
_N_SHARE_LEVELS = 90
# A common word has a frequency of at least 1/N, which limits each language to N common words.
_COMMON_WORD_INVERSE_FREQUENCY = 1000
# Letters, digits and non-ASCII bytes.
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte > 127 for byte in range(256)])


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A document always fails with fewer than `min_words` words, or with over `max_repeat_percent` of
    them in repeated 5-grams. The character distance check needs at least `guard_characters`
    characters, and the word distance check at least `guard_words` words. Small samples are noisy,
    so each distance threshold is raised by the divergence expected by chance at that length.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.16
    max_word_distance: float = 0.3
    guard_characters: int = 50
    guard_words: int = 25


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over character classes and sorted `common_words` plus "other"."""

    lang: str | None
    character_shares: np.ndarray
    common_words: np.ndarray
    word_shares: np.ndarray


def profile_languages(
    docs: DataFrame,
    n_common_words: int = 16,
    min_words: int = 1000,
    max_languages: int = 500,
) -> list[LanguageProfile]:
    """Build a profile for each `lang` from all of `docs`, which may be a trusted reference corpus.

    Character class proportions are length-weighted medians over the texts, so they are robust to
    junk documents. Profiles are sorted by descending word count and limited to `max_languages`.
    Languages under `min_words` words are skipped, except the largest. Null counts as a language.
    """
    texts = docs.select(F.col("lang").cast("string"), sanitized_text())
    counts = map_batches(
        texts, _count_by_language, "lang string, kind int, key long, n long"
    )
    totals, _ = store(
        counts.groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")), "counts"
    )
    kind, n = F.col("kind"), F.col("n")
    lang_sizes = totals.where((kind == _ALL_WORDS) & (n > 0)).select(
        "lang", n.alias("n_words")
    )
    top_langs = F.broadcast(
        lang_sizes.orderBy(F.desc("n_words"), "lang").limit(max_languages)
    )
    is_common = (kind == _WORD) & (
        n * _COMMON_WORD_INVERSE_FREQUENCY >= F.col("n_words")
    )
    profile_counts = join_null_safe(totals, top_langs, ["lang"]).where(
        (kind == _CLASS) | is_common
    )

    counts_by_lang = defaultdict(lambda: {_CLASS: Counter(), _WORD: Counter()})
    for row in sorted(
        profile_counts.collect(),
        key=lambda row: (-row.n_words, row.lang or "", row.key),
    ):
        counts_by_lang[row.lang, row.n_words][row.kind][row.key] = row.n

    profiles = []
    for (lang, n_words), counts_by_kind in counts_by_lang.items():
        if n_words >= min_words or not profiles:
            top_words = sorted(counts_by_kind[_WORD].most_common(n_common_words))
            word_hashes, word_counts = np.array(top_words, np.int64).reshape(-1, 2).T
            word_freqs = np.append(word_counts, n_words - word_counts.sum()) / n_words
            char_freqs = _median_shares(list(counts_by_kind[_CLASS].values()))
            profiles.append(LanguageProfile(lang, char_freqs, word_hashes, word_freqs))
    return profiles


def evaluate_quality_rules(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's text counts, distances to the closest language, and `kept` flag.

    The document's `lang` is ignored, so it can safely be wrong or missing. Ties go to the first
    profile. Without profiles, the distances are null and `kept` depends only on `base_failed`. Null
    and empty texts have zero counts and fail, and long texts are not truncated. Rows are evaluated
    independently, even with null or duplicate ids. Empty input returns an empty DataFrame.
    """

    def evaluate_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            counts = compute_text_counts(chunk["text"])
            is_repetitive = (
                100 * counts["n_repeat_words"]
                > rules.max_repeat_percent * counts["n_words"]
            )
            failed = (counts["n_words"] < rules.min_words) | is_repetitive
            is_outlier, *closest = _compare_to_profiles(
                chunk["text"], counts["characters"], profiles, rules
            )
            base_counts = (counts[name] for name in _BASE_COUNTS)
            columns = [
                chunk["doc_id"],
                *base_counts,
                failed,
                ~failed & ~is_outlier,
                *closest,
            ]
            yield pa.record_batch(columns, _VERDICTS_SCHEMA)

    return map_batches(
        select_texts(docs), evaluate_batches, from_arrow_schema(_VERDICTS_SCHEMA)
    )


def jensen_shannon_distance(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return each histogram's distance (0 to 1) to the `reference` distribution, or 1 if empty."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    totals = histograms.sum(axis=1)
    observed = histograms / np.maximum(totals, 1)[:, None]
    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.where(totals > 0, np.sqrt(divergence.clip(0, 1)), 1.0)


def _compare_to_profiles(
    texts: pa.Array,
    char_counts: np.ndarray,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules,
) -> tuple:
    """Return each text's outlier flag, closest language, and character and word distances to it."""
    if not profiles:
        return np.zeros(len(texts), bool), *[[None] * len(texts)] * 3
    words = _normalized_words(texts)
    vocab = np.unique(np.concatenate([profile.common_words for profile in profiles]))
    found, vocab_indices = lookup_sorted(words.hashes.view(np.int64), vocab)
    flat_indices = words.rows[found] * len(vocab) + vocab_indices
    term_counts = np.bincount(flat_indices, minlength=len(texts) * len(vocab)).reshape(
        len(texts), len(vocab)
    )

    char_distances, word_distances = np.empty((2, len(profiles), len(texts)))
    for i, profile in enumerate(profiles):
        common_counts = term_counts[:, np.searchsorted(vocab, profile.common_words)]
        histograms = np.column_stack(
            [common_counts, words.counts - common_counts.sum(axis=1)]
        )
        word_distances[i] = jensen_shannon_distance(histograms, profile.word_shares)
        char_distances[i] = jensen_shannon_distance(
            char_counts, profile.character_shares
        )
    closest = (char_distances + word_distances).argmin(axis=0), np.arange(len(texts))
    char_distances = char_distances[closest]
    word_distances = word_distances[closest]

    n_chars = char_counts.sum(axis=1)
    n_bins = len(profiles[0].word_shares)
    char_limit = _noise_adjusted_limit(
        rules.max_character_distance, char_counts.shape[1], n_chars
    )
    word_limit = _noise_adjusted_limit(rules.max_word_distance, n_bins, words.counts)
    is_outlier = (n_chars >= rules.guard_characters) & (char_distances > char_limit)
    is_outlier |= (words.counts >= rules.guard_words) & (word_distances > word_limit)
    return (
        is_outlier,
        [profiles[i].lang for i in closest[0]],
        char_distances,
        word_distances,
    )


def _noise_adjusted_limit(
    limit: float, n_bins: int, n_samples: np.ndarray
) -> np.ndarray:
    expected_divergence = (n_bins - 1) / (8 * np.log(2) * np.maximum(n_samples, 1))
    return np.sqrt(limit**2 + expected_divergence)


def _normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts into hashed words, lowercasing A-Z and dropping ASCII punctuation."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    return hash_runs(data, _IS_WORD_BYTE.take(data), offsets)


def _count_levels(histograms: np.ndarray) -> np.ndarray:
    """Bin texts by each character class's proportion, and sum the text lengths in each bin."""
    n_classes = histograms.shape[1]
    lengths = histograms.sum(axis=1, keepdims=True)
    bins = np.round(
        np.sqrt(histograms / np.maximum(lengths, 1)) * (_N_SHARE_LEVELS - 1)
    ).astype(int)
    flat_indices = (bins + np.arange(n_classes) * _N_SHARE_LEVELS).ravel()
    return np.bincount(
        flat_indices, lengths.repeat(n_classes), n_classes * _N_SHARE_LEVELS
    ).astype(np.int64)


def _median_shares(bin_counts: Sequence[int]) -> np.ndarray:
    cumulative_counts = np.array(bin_counts).reshape(-1, _N_SHARE_LEVELS).cumsum(axis=1)
    medians = (2 * cumulative_counts < cumulative_counts[:, -1:]).sum(
        axis=1
    ) ** 2 + 1e-9
    return medians / medians.sum()


def _count_by_language(batches: Batches) -> Batches:
    for batch in batches:
        word_hashes = defaultdict(list)
        class_counts = defaultdict(int)
        for chunk in split_batches([batch]):
            words = _normalized_words(chunk["text"])
            char_counts = character_histograms(chunk["text"])
            langs = chunk["lang"].dictionary_encode(null_encoding="encode")
            for lang_index, lang in enumerate(langs.dictionary.to_pylist()):
                mask = langs.indices.to_numpy() == lang_index
                word_hashes[lang].append(
                    words.hashes[np.repeat(mask, words.counts)].view(np.int64)
                )
                class_counts[lang] += _count_levels(char_counts[mask])
        for lang, hash_chunks in word_hashes.items():
            unique_hashes, word_counts = np.unique(
                np.concatenate(hash_chunks), return_counts=True
            )
            for kind, keys, counts in (
                (_CLASS, np.arange(len(class_counts[lang])), class_counts[lang]),
                (_WORD, unique_hashes, word_counts),
                (_ALL_WORDS, [0], [word_counts.sum()]),
            ):
                lang_col = pa.repeat(pa.scalar(lang, pa.string()), len(keys))
                kind_col = np.full(len(keys), kind, np.int32)
                yield pa.record_batch(
                    {"lang": lang_col, "kind": kind_col, "key": keys, "n": counts}
                )
