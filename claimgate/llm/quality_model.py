"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition sums the normal
equations of its rows, so every labelled row is used and only one small matrix is collected to the driver. Isotonic
regression then maps scores to probabilities. It is fitted on leave-one-out scores, which ridge regression gives in
closed form, so no separate calibration set is needed.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.llm.batches import map_text_batches, matrix_to_list_array
from claimgate.llm.text_statistics import STATISTIC_NAMES, text_statistics
from claimgate.operators.joins import narrow_to
from claimgate.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)

ACCEPT_FROM = 0.5

_ROWS_PER_PRODUCT = 2048
_SCORE_RANGE = (-1.0, 2.0)
_SCORE_BINS = 3000


@dataclass(frozen=True)
class TrainingConfig:
    frequencies: int = 256
    """Number of random frequencies. Each produces a sine and a cosine feature."""
    bandwidth: float = 1.0
    """Kernel bandwidth, as a root-mean-square difference of the statistics in standard deviations."""
    ridge: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardised statistics, plus a bias term."""

    centre: np.ndarray
    directions: np.ndarray

    @classmethod
    def draw(cls, mean: np.ndarray, stddev: np.ndarray, config: TrainingConfig) -> Self:
        normal_samples = np.random.default_rng(config.seed).standard_normal(
            (len(mean), config.frequencies)
        )
        length_scale = (
            np.where(stddev > 1e-9, stddev, 1.0) * config.bandwidth * np.sqrt(len(mean))
        )
        return cls(mean, normal_samples / length_scale[:, None])

    @property
    def size(self) -> int:
        return 2 * self.directions.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.directions
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            self.directions.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    """Knots of the piecewise linear calibration curve, in two rows: ascending ridge scores and their probabilities."""

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on all documents whose `doc_id` has a `quality` of 0 or 1 in `labels`. Features use only the text.

        Null ids and labels are ignored, multiple labels for one id are averaged, and duplicate documents count as
        separate examples. If there are no labelled documents, every score is 0.5.
        """
        with scratch_scope():
            examples, moments = _build_training_examples(docs, labels)
            mean, stddev = (
                np.nan_to_num(np.array(moments[name], float))
                for name in ("centre", "deviation")
            )
            features = FourierFeatures.draw(mean, stddev, config)
            if not moments["count"]:
                return cls(
                    features, np.zeros(features.size), np.array([[0.0], [ACCEPT_FROM]])
                )
            equations = _compute_normal_equations(examples, features)
            penalty = np.diag([config.ridge] * (features.size - 1) + [0.0])
            # Avoid `inv`: OpenBLAS's threaded LU can deadlock after a fork, and a process that ran Spark has forked.
            inverse = np.linalg.pinv(equations[:, :-1] + penalty, hermitian=True)
            weights = inverse @ equations[:, -1]
            return cls(
                features,
                weights,
                fit_isotonic_knots(
                    _compute_leave_one_out_histogram(
                        examples, features, weights, inverse
                    )
                ),
            )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text has quality 1. Null and empty texts are supported."""
        features = self.features
        weights = self.weights
        knots = self.knots

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(features(text_statistics(texts)) @ weights, *knots)
            )

        return map_text_batches(predict_probabilities, "double", text)

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score at least `ACCEPT_FROM`, with all their columns."""
        return docs.filter(self.score() >= ACCEPT_FROM)


def fit_isotonic_knots(bins: Iterable[Sequence[float]]) -> np.ndarray:
    """Run pool adjacent violators on (count, score sum, label sum) bins sorted by score. Return each pool's means."""
    pools: list[np.ndarray] = []
    for sums in bins:
        pool = np.array(sums, float)
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    return np.array([pool[1:] / pool[0] for pool in pools]).T


def _build_training_examples(
    docs: DataFrame, labels: DataFrame
) -> tuple[DataFrame, dict]:
    """Return each labelled document's `statistics` and `label`, plus the row count and the feature means and stddevs."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(text_statistics(texts))

    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    quality = F.col("quality").cast("double")
    valid_labels = labels.filter(F.isnotnull("doc_id") & quality.isin(0, 1))
    targets, count = materialize_with_count(
        valid_labels.groupBy(doc_id).agg(F.avg(quality).alias("label"))
    )
    labelled = narrow_to(docs.select(doc_id, "text"), targets, ["doc_id"], count)
    statistics_df = labelled.select(
        "doc_id",
        map_text_batches(compute_statistics, "array<double>").alias("statistics"),
    )
    columns = [F.col("statistics")[index] for index in range(len(STATISTIC_NAMES))]
    return materialize_with_metrics(
        statistics_df.join(targets, "doc_id").drop("doc_id"),
        count=F.count("*"),
        centre=F.array(*map(F.avg, columns)),
        deviation=F.array(*map(F.stddev_pop, columns)),
    )


def _iter_feature_batches(
    batches: Iterable[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_PRODUCT):
            chunk = batch.slice(start, _ROWS_PER_PRODUCT)
            yield features(
                chunk["statistics"].flatten().to_numpy().reshape(len(chunk), -1)
            ), chunk["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute the matrix [X'X, X'y] as per-partition partial sums, then shuffle by matrix row to merge them."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((features.size, features.size + 1))
        for feature_matrix, labels in _iter_feature_batches(batches, features):
            sums += feature_matrix.T @ np.column_stack([feature_matrix, labels])
        yield pa.record_batch(
            {"equation": np.arange(features.size), "sums": matrix_to_list_array(sums)}
        )

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((features.size, features.size + 1))
        in_partition = np.zeros(features.size, bool)
        for batch in batches:
            np.add.at(
                sums,
                batch["equation"].to_numpy(),
                batch["sums"].flatten().to_numpy().reshape(len(batch), -1),
            )
            in_partition[batch["equation"].to_numpy()] = True
        yield pa.record_batch(
            {
                "equation": np.flatnonzero(in_partition),
                "sums": matrix_to_list_array(sums[in_partition]),
            }
        )

    schema = "equation bigint, sums array<double>"
    summed = (
        examples.mapInArrow(sum_partition, schema)
        .repartition("equation")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    return np.stack(summed.sort_by("equation")["sums"].to_numpy())


def _compute_leave_one_out_histogram(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[Sequence[float]]:
    """Compute a histogram of the examples' leave-one-out scores, as input for `fit_isotonic_knots`."""

    def score_leave_one_out(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for feature_matrix, labels in _iter_feature_batches(batches, features):
            leverage = ((feature_matrix @ inverse) * feature_matrix).sum(axis=1)
            scores = labels - (labels - feature_matrix @ weights) / np.maximum(
                1 - leverage, 1e-9
            )
            yield pa.record_batch(
                {"score": np.clip(scores, *_SCORE_RANGE), "label": labels}
            )

    bin_width = (_SCORE_RANGE[1] - _SCORE_RANGE[0]) / _SCORE_BINS
    scored = examples.mapInArrow(score_leave_one_out, "score double, label double")
    bins = scored.groupBy(F.floor(F.col("score") / bin_width)).agg(
        F.count("*"), F.sum("score"), F.sum("label")
    )
    return [sums for _, *sums in sorted(bins.collect())]
