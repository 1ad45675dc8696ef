"""Feature preprocessing as a Spark ML pipeline stage, so it can be tuned and saved with any Spark ML predictor."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Predictor
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, zeroifnull

from loanscope.functions.features import FeaturePreprocessor
from loanscope.operators.preparation import fit_filled_preparation, require_raw
from loanscope.schema import LABEL


class FeaturePreparerModel(
    Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a vector column containing the fifteen features, with missing values imputed."""

    learned = Param(
        Params._dummy(),
        "learned",
        "the learned preparation as JSON",
        TypeConverters.toString,
    )

    def preparation(self) -> FeaturePreprocessor:
        params = json.loads(self.getOrDefault(self.learned))
        return FeaturePreprocessor(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in params.items()
            }
        )

    def feature_names(self) -> list[str]:
        return list(self.preparation().feature_sql())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return require_raw(dataset).withColumn(
            self.getFeaturesCol(), array_to_vector(self.preparation().vector())
        )


class FeaturePreparer(
    Estimator, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Learns the median income and imputation values from the training data."""

    def _fit(self, dataset: DataFrame) -> FeaturePreparerModel:
        model = FeaturePreparerModel()
        model.set(
            model.learned,
            json.dumps(asdict(fit_filled_preparation(dataset, fallback=0.0))),
        )
        model.set(model.featuresCol, self.getFeaturesCol())
        return model


def with_preparation(predictor: Predictor) -> Pipeline:
    """Build a pipeline that preprocesses raw labelled applicants, then fits a classifier or regressor on the label."""
    return Pipeline(
        stages=[
            FeaturePreparer(),
            predictor.copy().setFeaturesCol("features").setLabelCol(LABEL),
        ]
    )


def score_with(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``proba`` to raw rows: a classifier's probability of default, or a regressor's prediction."""
    predictor = model.stages[-1]
    proba = col(predictor.getPredictionCol())
    if isinstance(predictor, ProbabilisticClassificationModel):
        # A classifier trained without any defaulters has only one class.
        proba = zeroifnull(get(vector_to_array(predictor.getProbabilityCol()), 1))
    return model.transform(df).select(*df.columns, proba.alias("proba"))
