"""A quality classifier co-trained (Blum and Mitchell, COLT 1998) on a content view and a metadata view."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64, zeroifnull

from loanscope.llm.batches import binary_array, flatten_bytes, utf8, with_arrow_columns
from loanscope.llm.bounded import sample_by_hash, top_n_rows
from loanscope.llm.logistic import LogisticModel, sigmoid, smooth_labels
from loanscope.llm.quality_views import (
    N_CONTENT_FEATURES,
    N_METADATA_FEATURES,
    content_view,
    metadata_view,
)
from loanscope.llm.staging import ScratchTables
from loanscope.session import cached

VIEWS = {
    "content": slice(0, N_CONTENT_FEATURES),
    "metadata": slice(N_CONTENT_FEATURES, N_CONTENT_FEATURES + N_METADATA_FEATURES),
}
PENALTIES = {"content": 0.01, "metadata": 1.0}
# Every Nth labelled row is held out from training to calibrate and combine the views.
CALIBRATION_STEP = 4
MIN_CALIBRATION_ROWS = 2


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier for each view, and the weights that combine their log-odds."""

    views: dict[str, LogisticModel]
    combination: LogisticModel
    n_pseudo_labels: int

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add each view's probability of good quality, the combined ``score``, and ``keep`` (``score >= threshold``).

        Existing columns with these names are overwritten. Null text, source and language are treated as empty, and null
        ``n_chars`` as 0. Texts are not truncated. Returns one row per input row, including duplicates, with no shuffle.
        """

        def score_batch(*columns: pa.Array) -> dict[str, np.ndarray]:
            log_odds = _predict_log_odds(self.views, _extract_features(*columns))
            score = sigmoid(self.combination.log_odds(log_odds))
            view_scores = {
                f"{name}_score": sigmoid(column)
                for name, column in zip(VIEWS, log_odds.T, strict=True)
            }
            return {**view_scores, "score": score, "keep": score >= threshold}

        schema = (
            "content_score double, metadata_score double, score double, keep boolean"
        )
        return with_arrow_columns(docs, score_batch, schema, *_view_inputs())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    n_rounds: int = 3,
    growth_size: int = 1000,
    min_confidence: float = 0.9,
    seed: int = 0,
) -> QualityModel:
    """Co-train a quality model on ``docs``, some of which have a ``quality`` of 0 or 1 in ``labels``.

    The views are initialized from a sample of at most ``max_labelled`` labelled rows. In each round, both score every
    unlabelled document and each is refitted with the other's most confident pseudo-labels. These must meet
    ``min_confidence`` and follow the labelled class distribution; their limit grows by ``growth_size`` per round. A
    pseudo-label is skipped if the student view's evidence against it outweighs the teacher view's evidence for it. Ties
    are broken by a seeded hash. Each fit therefore uses at most ``max_labelled + n_rounds * growth_size`` rows.

    Null labels, and labels or documents with a null id, are treated as unlabelled. Conflicting labels resolve to the
    minimum, and pseudo-labelled rows are deduplicated. Without negative examples the model never learns the negative
    class, and with no labels every document scores 0.5. Columns other than ``doc_id``, ``text``, ``source``, ``lang``
    and ``n_chars`` are ignored.
    """

    def featurize(*columns: pa.Array) -> dict[str, pa.Array]:
        features = _extract_features(*columns)
        return {
            "features": binary_array(
                features.view(np.uint8),
                np.arange(len(features) + 1) * features[0].nbytes,
            )
        }

    doc_labels = labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("label"))
    sample_hash = xxhash64(lit(seed), "doc_id", "features").alias("draw")
    featurized = with_arrow_columns(
        docs, featurize, "features binary", *_view_inputs()
    ).select("doc_id", "features")

    with ScratchTables(docs.sparkSession, "cotraining") as scratch:
        joined = featurized.join(doc_labels.hint("shuffle_hash"), "doc_id", "left")
        pool = scratch.save("pool", joined.select("features", "label", sample_hash))
        features, targets = _to_training_arrays(
            sample_by_hash(
                pool.filter("label IS NOT NULL"), col("draw"), max_labelled
            ).toArrow()
        )
        is_holdout = _calibration_mask(targets)
        train = features[~is_holdout], targets[~is_holdout]
        views = {name: _fit_view(name, train) for name in VIEWS}

        n_pseudo_labels = 0
        positive_prior = (targets.sum() + 1) / (len(targets) + 2)
        for round_number in range(1, n_rounds + 1):
            pseudo_labels = _select_pseudo_labels(
                pool.filter("label IS NULL"),
                views,
                round_number * growth_size,
                positive_prior,
                min_confidence,
            )
            teachers = np.array(pseudo_labels["teacher"].to_pylist(), str)
            views = {
                name: _fit_view(
                    name,
                    train,
                    _to_training_arrays(pseudo_labels.filter(teachers != name)),
                )
                for name in VIEWS
            }
            n_pseudo_labels = len(pseudo_labels)

    if not is_holdout.any():
        return QualityModel(
            views,
            LogisticModel(np.full(len(VIEWS), 1 / len(VIEWS)), 0.0),
            n_pseudo_labels,
        )
    features, targets = features[is_holdout], targets[is_holdout]
    views = {
        name: view.calibrated(features[:, VIEWS[name]], targets)
        for name, view in views.items()
    }
    return QualityModel(
        views,
        LogisticModel.fit(
            _predict_log_odds(views, features), smooth_labels(targets), 0.1
        ),
        n_pseudo_labels,
    )


def _select_pseudo_labels(
    pool: DataFrame,
    views: dict[str, LogisticModel],
    n: int,
    positive_prior: float,
    min_confidence: float,
) -> pa.Table:
    """Return the features and ``label`` of each ``teacher`` view's most confident predictions, up to ``n`` per view."""

    def score_batch(features: pa.Array) -> dict[str, np.ndarray]:
        return dict(
            zip(
                VIEWS,
                _predict_log_odds(views, _unpack_features(features)).T,
                strict=True,
            )
        )

    joint_prediction = sum(col(name) - _logit(positive_prior) for name in VIEWS) >= 0
    predictions = with_arrow_columns(
        pool, score_batch, "content double, metadata double", col("features")
    )
    with cached(predictions.select("draw", *VIEWS)) as scored:
        selections = []
        for name in VIEWS:
            for label, prior in ((True, positive_prior), (False, 1 - positive_prior)):
                margin = col(name) if label else -col(name)
                confident = scored.filter(
                    (margin >= _logit(min_confidence)) & (joint_prediction == label)
                )
                top_rows = top_n_rows(confident, int(n * prior), -margin, "draw")
                selections.append(
                    top_rows.select(
                        "draw", lit(label).alias("label"), lit(name).alias("teacher")
                    )
                )
        selected = broadcast(reduce(DataFrame.union, selections).distinct())
        return (
            pool.drop("label")
            .join(selected, "draw")
            .distinct()
            .toArrow()
            .sort_by("draw")
        )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _fit_view(name: str, *examples: tuple[np.ndarray, np.ndarray]) -> LogisticModel:
    features, labels = (np.concatenate(parts) for parts in zip(*examples, strict=True))
    return LogisticModel.fit(features[:, VIEWS[name]], labels, PENALTIES[name])


def _calibration_mask(targets: np.ndarray) -> np.ndarray:
    """Return a stratified holdout mask, or all False if either class would have too few calibration rows."""
    rows = [
        np.flatnonzero(targets == label)[CALIBRATION_STEP - 1 :: CALIBRATION_STEP]
        for label in (True, False)
    ]
    return np.isin(np.arange(len(targets)), np.concatenate(rows)) & (
        min(map(len, rows)) >= MIN_CALIBRATION_ROWS
    )


def _view_inputs() -> Sequence[Column]:
    return (
        utf8("text"),
        utf8("source"),
        utf8("lang"),
        zeroifnull(col("n_chars").cast("long")),
    )


def _extract_features(texts: pa.Array, *metadata: pa.Array) -> np.ndarray:
    return np.hstack([content_view(texts), metadata_view(texts, *metadata)]).astype(
        np.float16
    )


def _predict_log_odds(
    views: dict[str, LogisticModel], features: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [views[name].log_odds(features[:, columns]) for name, columns in VIEWS.items()]
    )


def _unpack_features(features: pa.Array) -> np.ndarray:
    return (
        flatten_bytes(features)[0]
        .view(np.float16)
        .reshape(-1, N_CONTENT_FEATURES + N_METADATA_FEATURES)
    )


def _to_training_arrays(examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_features(examples["features"].combine_chunks()), np.asarray(
        examples["label"], bool
    )
