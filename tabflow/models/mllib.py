"""Adapters that expose MLlib classifiers as learners."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from tabflow.models.linear import LinearModel
from tabflow.operators.vectors import feature_names


@dataclass(frozen=True)
class MLlibModel:
    """A fitted MLlib classifier. Its score is the positive-class probability if available, otherwise the margin."""

    fitted: Transformer

    def transform(self, df: DataFrame) -> DataFrame:
        scored = self.fitted.transform(_with_vector(df))
        source_col = (
            "probability" if self.fitted.hasParam("probabilityCol") else "rawPrediction"
        )
        return scored.withColumns(
            {
                "score": vector_to_array(source_col)[1],
                "predicted": col("prediction").cast("int"),
            }
        ).drop("_vector", "rawPrediction", "probability", "prediction")


@dataclass(frozen=True)
class MLlibLearner:
    """Wraps a binary MLlib classifier for cross-validation and stacking with other learners."""

    classifier: Estimator

    def fit(self, train: DataFrame) -> MLlibModel:
        classifier = self.classifier.copy().setFeaturesCol("_vector")
        if "weight" in train.columns:
            classifier.setWeightCol("weight")
        # Declare both classes so that fitting also works on single-class training data.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        return MLlibModel(
            classifier.fit(_with_vector(train).withMetadata("label", label_metadata))
        )


@dataclass(frozen=True)
class Logistic:
    """MLlib logistic regression, with coefficients rounded to six significant digits.

    The trailing digits depend on task completion order, so rounding makes scores reproducible.
    Empty training data yields a model that predicts a probability of 0.5 for every row.
    """

    ridge: float = 1e-3

    def fit(self, train: DataFrame) -> LinearModel:
        if train.isEmpty():
            return LinearModel(
                feature_names(train), [0.0] * len(feature_names(train)), 0.0, "log_odds"
            )
        fitted = MLlibLearner(LogisticRegression(regParam=self.ridge)).fit(train).fitted
        *weights, intercept = (
            float(f"{w:.6g}")
            for w in [*fitted.coefficients.toArray(), fitted.intercept]
        )
        return LinearModel(feature_names(train), weights, intercept, "log_odds")


def _with_vector(df: DataFrame) -> DataFrame:
    is_array = isinstance(df.schema["features"].dataType, ArrayType)
    return df.withColumn(
        "_vector", array_to_vector("features") if is_array else col("features")
    )
