"""Document quality scoring with kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training needs
only fixed-size normal equations, summed over all labelled documents. Isotonic regression then
calibrates the ridge scores to probabilities. It is fitted to leave-one-out scores, which ridge
regression gives in closed form, so no separate calibration set is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.llm.corpus import binary_labels, split_batches, store, select_texts
from epitally.llm.text_statistics import CHARACTER_CLASSES, compute_text_counts
from epitally.session import Batches, map_batches

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "short_words",
    "echoed_words",
    "repeated_words",
    "repeated_lines",
    *(f"{name}_characters" for name in CHARACTER_CLASSES),
)
# Floor on the standard deviation, so scaling does not amplify near-constant statistics.
_MIN_STDDEV = 0.02
# Number of tasks that sum the per-partition normal equations before they are collected.
_REDUCE_PARTITIONS = 16
# For calibration, ridge scores are rounded to this many steps per unit and clipped to this range.
_SCORE_STEPS, _SCORE_RANGE = 500, (-1.0, 2.0)


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierMap":
        """Sample a feature map for a Gaussian kernel with the given per-dimension length scales."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, samples: np.ndarray) -> np.ndarray:
        features = np.cos(samples @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(samples))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` over `features`, with P(label = 1) at ascending `knots` in `chances`."""

    features: FourierMap
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return `(doc_id, score)` for each row of `document_statistics`, with scores in [0, 1]."""

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                raw_scores = self.features(_statistics_matrix(batch)) @ self.weights
                scores = np.interp(raw_scores, self.knots, self.chances).round(9)
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return map_batches(statistics, score_batches, "doc_id long, score double")


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and full-text `STATISTICS` per row. Ratios are square-root transformed."""

    def compute_statistics(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            counts = compute_text_counts(chunk["text"])
            n_words = np.maximum(counts["n_words"], 1)
            n_lines = np.maximum(counts["n_lines"], 1)
            char_counts = counts["characters"].T
            lengths = (
                counts["n_words"],
                counts["word_chars"] / n_words,
                counts["n_words"] / n_lines,
            )
            ratios = (
                counts["n_short_words"] / n_words,
                counts["n_echoed_words"] / n_words,
                counts["n_repeat_words"] / n_words,
                counts["n_dup_lines"] / n_lines,
                *(char_counts / np.maximum(char_counts.sum(axis=0), 1)),
            )
            columns = [chunk["doc_id"], *np.log1p(lengths), *np.sqrt(ratios)]
            yield pa.record_batch(columns, ["doc_id", *STATISTICS])

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    return map_batches(select_texts(docs), compute_statistics, schema)


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to `labels(doc_id, quality)` using all labelled rows of `document_statistics`.

    `bandwidth` is the kernel's length scale in standard deviations of each statistic over all rows.
    """
    stddevs = statistics.agg(
        *(F.round(F.stddev_pop(name), 6) for name in STATISTICS)
    ).first()
    length_scales = bandwidth * np.array(
        [max(stddev or 0, _MIN_STDDEV) for stddev in stddevs]
    )
    feature_map = FourierMap.draw(length_scales, n_features, seed)

    examples, _ = store(
        statistics.join(binary_labels(labels, "quality"), "doc_id"), "examples"
    )
    augmented_matrix = _normal_equations(examples, feature_map)
    # Invert by eigendecomposition: OpenBLAS's LU routines can deadlock after forking the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(augmented_matrix[:, :-1])
    inverse = eigenvectors / (eigenvalues + l2_penalty) @ eigenvectors.T
    weights = inverse @ augmented_matrix[:, -1]

    def score_leave_one_out(batches: Batches) -> Batches:
        for batch in batches:
            design = feature_map(_statistics_matrix(batch))
            targets = batch["label"].to_numpy()
            leverage = (design @ inverse * design).sum(axis=1)
            raw_scores = (design @ weights - leverage * targets) / (1 - leverage)
            binned_scores = (
                np.round(raw_scores.clip(*_SCORE_RANGE) * _SCORE_STEPS) / _SCORE_STEPS
            )
            yield pa.record_batch({"raw": binned_scores, "label": targets})

    loo_scores = map_batches(examples, score_leave_one_out, "raw double, label int")
    score_bins = sorted(
        loo_scores.groupBy("raw").agg(F.sum("label"), F.count("*")).collect()
    )
    return QualityModel(feature_map, weights, *fit_isotonic(score_bins))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model to `labels(doc_id, quality)`, and return `(doc_id, score)` for every row.

    Scores depend only on the text, so identical texts get the same score. Null and empty texts are
    treated as having no words, and long texts are not truncated. Rows with null or duplicate ids
    are scored normally. Null and unmatched labels are ignored; with no labels, every score is 0.5.
    Empty input returns an empty DataFrame.
    """
    statistics, _ = store(document_statistics(docs), "document-statistics")
    return fit_quality_model(statistics, labels).score(statistics)


def fit_isotonic(
    score_bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on `(score, positives, count)`, sorted by score.

    Returns each pool's mean score and positive rate, both increasing.
    """
    pools: list[np.ndarray] = []
    for score, positives, count in score_bins or [(0.0, 1, 2)]:
        pool = np.array([score * count, positives, count], float)
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, positives, counts = np.array(pools).T
    return score_sums / counts, positives / counts


def _statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in STATISTICS])


def _normal_equations(examples: DataFrame, feature_map: FourierMap) -> np.ndarray:
    """Return the augmented matrix `[Z^T Z | Z^T y]`, summed within and then across partitions."""

    def sum_to_row(matrices: Iterator[np.ndarray]) -> Batches:
        if isinstance(total := sum(matrices), np.ndarray):
            yield pa.record_batch({"products": [total.ravel()]})

    def compute_products(batch: pa.RecordBatch) -> np.ndarray:
        design = feature_map(_statistics_matrix(batch))
        return design.T @ np.column_stack([design, batch["label"].to_numpy()])

    def sum_products(batch: pa.RecordBatch) -> np.ndarray:
        return (
            batch["products"].flatten().to_numpy().reshape(-1, dim, dim + 1).sum(axis=0)
        )

    dim = len(feature_map.phases) + 1
    schema = "products array<double>"
    partials = map_batches(
        examples, lambda batches: sum_to_row(map(compute_products, batches)), schema
    )
    partials = partials.repartition(_REDUCE_PARTITIONS)
    sums = map_batches(
        partials, lambda batches: sum_to_row(map(sum_products, batches)), schema
    )
    return sum(map(sum_products, sums.toArrow().to_batches()), np.zeros((dim, dim + 1)))
