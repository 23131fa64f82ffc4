"""Toxicity scoring on deobfuscated text.

The score increases with the total weight of a text's toxic words and decreases with its length, so
an isolated word does not flag a long document. Words and weights are learned from labels alone;
there is no built-in word list, so the model is language-agnostic.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.llm import arrays
from epitally.llm.corpus import (
    VOCABULARY_CHUNK_BYTES,
    binary_labels,
    broadcast_if_within_limit,
    split_batches,
    store,
    text_slices,
    select_texts,
    sanitized_text,
)
from epitally.llm.deobfuscation import (
    CharacterModel,
    Decoder,
    count_character_grams,
    is_letter,
)
from epitally.llm.words import Words, code_points, hash_runs, to_python_strings
from epitally.session import Batches, map_batches, ship_package

THRESHOLD = 0.5

# Shingle size in words. Examples with the same MinHash are treated as duplicates.
_FAMILY_WORDS = 8
# Initial curve parameters, and the L2 penalties that regularize the fit toward them.
_PRIOR_CURVE = (8.0, math.log(500), -6.0)
_CURVE_PENALTIES = (0.01, 0.5, 0.01)
# Each weight is regularized toward its prior minus this, so low-confidence words end at exactly 0.
_SHRINKAGE = 0.25
_STEPS = 400
_WEIGHT_RATE = 0.05
_CURVE_RATES = (0.3, 0.1, 0.3)


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, a sorted `lexicon` of word hashes with `weights`, and a logistic `curve`.

    The curve parameters are a slope, the log of the text length at which length normalization takes
    effect, and an intercept. Short texts are therefore scored by toxic word count, and long texts
    by density.
    """

    characters: CharacterModel
    lexicon: np.ndarray
    weights: np.ndarray
    curve: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is toxic. The text must not be null."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(self.characters)
            for texts in batches:
                scores = (
                    self._score(decoder.restore(texts[chunk]))
                    for chunk in text_slices(texts)
                )
                yield pa.array(np.concatenate([[], *scores]))

        ship_package()
        return F.arrow_udf(score_batches, "double")(text)

    def restore(self, text: Column) -> Column:
        """Lowercase and deobfuscate `text` as is done for scoring. The text must not be null."""

        def restore_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(self.characters)
            for texts in batches:
                chunks = (decoder.restore(texts[chunk]) for chunk in text_slices(texts))
                yield pa.array(
                    [text for chunk in chunks for text in chunk], pa.string()
                )

        ship_package()
        return F.arrow_udf(restore_batches, "string")(text)

    def _score(self, restored: Sequence[str]) -> np.ndarray:
        words = _extract_alphabetic_words(restored)
        matches, term_ids = arrays.lookup_sorted(
            words.hashes.view(np.int64), self.lexicon
        )
        weight_sums = np.bincount(
            words.rows[matches], self.weights[term_ids], len(restored)
        )
        slope, log_length, intercept = self.curve
        return _sigmoid(
            slope * _concentration(weight_sums, words.counts, log_length) + intercept
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    lexicon_size: int = 2048,
) -> ToxicityModel:
    """Fit the character model on all `docs` and the classifier on `labels(doc_id, toxic)`.

    The classifier is trained on at most `max_examples` labelled ids, sampled by hash, and keeps at
    most `lexicon_size` words. Exact duplicates and most near-duplicates among the examples count
    once. Labels that are null or match no document are ignored. With no toxic examples, nothing is
    classified as toxic.
    """
    character_model = CharacterModel(count_character_grams(docs))
    texts = select_texts(docs)
    matched_labels = binary_labels(labels, "toxic").join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled = texts.join(
        broadcast_if_within_limit(sampled_labels, max_examples), "doc_id"
    )
    examples, n_examples = store(
        _deduplicate_examples(labelled, character_model), "toxicity-examples"
    )
    lexicon, priors = _select_lexicon(examples, n_examples, lexicon_size)
    return ToxicityModel(
        character_model, lexicon, *_fit(_count_lexicon_terms(examples, lexicon), priors)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `(doc_id, score)` for every row, with scores from 0 to 1.

    The score depends only on the text, so identical texts get the same score. Null and empty texts
    score as texts without toxic words, and long texts are not truncated. Rows with null or
    duplicate ids are scored like any other. Empty input produces empty output.
    """
    return select_texts(docs).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged and without a shuffle."""
    return docs.filter(model.score(sanitized_text()) < threshold)


def _extract_alphabetic_words(texts: Sequence[str]) -> Words:
    codes, bounds = code_points(texts)
    return hash_runs(codes.astype(np.uint16), is_letter(codes), bounds)


def _concentration(
    weight_sums: np.ndarray, n_words: np.ndarray, log_length: float
) -> np.ndarray:
    return np.log1p(weight_sums) - np.log1p(n_words / math.exp(log_length))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _deduplicate_examples(
    labelled: DataFrame, character_model: CharacterModel
) -> DataFrame:
    """Return one deobfuscated `(doc_id, label, text)` row per label and near-duplicate cluster."""

    def restore_and_hash(batches: Batches) -> Batches:
        decoder = Decoder(character_model)
        for chunk in split_batches(batches):
            restored = decoder.restore(chunk["text"])
            words = _extract_alphabetic_words(restored)
            rows, starts = words.windows(_FAMILY_WORDS)
            minhashes = np.zeros(len(chunk), np.int64)
            np.minimum.at(
                minhashes,
                rows,
                words.window_hashes(_FAMILY_WORDS, starts).view(np.int64),
            )
            columns = [chunk["doc_id"], chunk["label"], restored, minhashes]
            yield pa.record_batch(columns, ["doc_id", "label", "text", "family"])

    restored = map_batches(
        labelled, restore_and_hash, "doc_id long, label int, text string, family long"
    )
    dedup_key = F.coalesce(F.nullifzero("family"), F.xxhash64("text"))
    row_num = F.row_number().over(
        Window.partitionBy("label", dedup_key).orderBy("doc_id", "text")
    )
    return (
        restored.withColumn("place", row_num)
        .filter("place = 1")
        .select("doc_id", "label", "text")
    )


def _select_lexicon(examples: DataFrame, n_examples: int, size: int) -> tuple:
    """Return the words most associated with toxic examples, and the probability each is toxic."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        for chunk in split_batches(batches, VOCABULARY_CHUNK_BYTES):
            words = _extract_alphabetic_words(to_python_strings(chunk["text"]))
            vocabulary, term_ids = np.unique(
                words.hashes.view(np.int64), return_inverse=True
            )
            pair_keys = np.sort(term_ids * len(chunk) + words.rows)
            term_ids, rows = np.divmod(
                pair_keys[arrays.find_runs(pair_keys)[0]], len(chunk)
            )
            toxic = np.bincount(term_ids, chunk["label"].to_numpy()[rows]).astype(
                np.int64
            )
            yield pa.record_batch(
                {"word": vocabulary, "toxic": toxic, "n": np.bincount(term_ids)}
            )

    base_rate = (examples.filter("label = 1").count() + 1) / (n_examples + 2)
    partials = map_batches(
        examples, count_doc_frequencies, "word long, toxic long, n long"
    )
    counts = partials.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    )
    toxic = F.col("toxic")
    clean = F.col("n") - F.col("toxic")
    n = F.col("n")
    log_likelihood_ratio = toxic * F.log(toxic / (n * base_rate)) + F.zeroifnull(
        clean * F.log(clean / (n * (1 - base_rate)))
    )
    candidates = counts.filter(
        (toxic >= 2) & (toxic * (1 - base_rate) > 3 * clean * base_rate)
    )
    ranked = candidates.select("word", log_likelihood_ratio.alias("evidence")).orderBy(
        F.desc("evidence"), "word"
    )
    selected = ranked.limit(size).toArrow().sort_by("word")
    # Correct for multiple comparisons: more examples mean more words that may score high by chance.
    correction = np.log(20 * (n_examples + 1))
    return selected["word"].to_numpy(), _sigmoid(
        selected["evidence"].to_numpy() - correction
    )


def _count_lexicon_terms(examples: DataFrame, lexicon: np.ndarray) -> pa.Table:
    """Return each example's label, word count, and matching lexicon `entries` with their counts."""

    def count_terms(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            words = _extract_alphabetic_words(to_python_strings(chunk["text"]))
            matches, term_ids = arrays.lookup_sorted(
                words.hashes.view(np.int64), lexicon
            )
            pair_keys, counts = np.unique(
                words.rows[matches] << 32 | term_ids, return_counts=True
            )
            offsets = np.searchsorted(pair_keys >> 32, np.arange(len(chunk)))
            lists = (
                arrays.to_list_array(values.astype(np.int32), offsets)
                for values in (pair_keys, counts)
            )
            columns = [chunk["doc_id"], chunk["label"], words.counts, *lists]
            yield pa.record_batch(
                columns, ["doc_id", "label", "n_words", "entries", "counts"]
            )

    schema = (
        "doc_id long, label int, n_words long, entries array<int>, counts array<int>"
    )
    return map_batches(examples, count_terms, schema).toArrow().sort_by("doc_id")


def _fit(term_counts: pa.Table, priors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the L2-regularized log loss with Adam, clipping each word's weight to [0, 1]."""
    labels = term_counts["label"].to_numpy()
    n_words = term_counts["n_words"].to_numpy()
    lists = term_counts["entries"].combine_chunks()
    rows = lists.value_parent_indices().to_numpy()
    term_ids = lists.flatten().to_numpy()
    counts = term_counts["counts"].combine_chunks().flatten().to_numpy()

    prior_means = np.append(priors - _SHRINKAGE, _PRIOR_CURVE)
    learning_rates = np.append(np.full(len(priors), _WEIGHT_RATE), _CURVE_RATES)
    penalties = np.append(np.ones(len(priors)), _CURVE_PENALTIES)
    params = np.append(priors, _PRIOR_CURVE)
    moment1 = 0.0
    moment2 = 0.0
    weights, curve = np.split(params, [len(priors)])
    for step in range(1, _STEPS + 1):
        slope, log_length, intercept = curve
        weight_sums = np.bincount(rows, counts * weights[term_ids], len(labels))
        concentration = _concentration(weight_sums, n_words, log_length)
        errors = _sigmoid(slope * concentration + intercept) - labels
        weight_grad = np.bincount(
            term_ids, counts * (errors * slope / (1 + weight_sums))[rows], len(priors)
        )
        length_factor = n_words / (n_words + math.exp(log_length))
        curve_grad = (
            errors @ concentration,
            slope * (errors @ length_factor),
            errors.sum(),
        )
        gradient = np.append(weight_grad, curve_grad) + penalties * (
            params - prior_means
        )

        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.95 * moment2 + 0.05 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-6)
        )
        params -= learning_rates * (1 - step / _STEPS) * direction
        weights.clip(0, 1, out=weights)
    return weights, curve
