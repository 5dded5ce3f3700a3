"""Logistic regression on a small set of categorical and numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hirehouse.session import checkpoint

# Number of hash buckets. Feature hashing keeps the model size independent of the data.
HASHED_FEATURES = 2**14

# L2 regularization strength, in units of one row's log-likelihood, so its effect decreases with more data.
L2_PENALTY = 10.0
MAX_ITERATIONS = 40
TOLERANCE = 1e-4


@dataclass(frozen=True)
class ProbabilityModel:
    """A fitted binary classifier. Falls back to the smoothed ``base_rate`` unless trained on both classes."""

    hasher: FeatureHasher
    regression: LogisticRegressionModel | None
    base_rate: float

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``. Null and unseen feature values do not affect it."""
        if self.regression is None:
            return df.withColumn(output_col, lit(self.base_rate))
        scored = self.regression.transform(self.hasher.transform(df))
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )


def fit_probability_model(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> ProbabilityModel:
    """Fit a probability model for the boolean ``label_col``. String and boolean features are categorical.

    Identical examples are first aggregated into one weighted row, so training iterates over distinct
    feature combinations and the full dataset is scanned only once.
    """
    weighted_df = checkpoint(
        train_df.groupBy(
            *feature_cols, col(label_col).cast("double").alias("label")
        ).count()
    )
    n_total, n_positive = (
        value or 0
        for value in weighted_df.selectExpr("sum(count)", "sum(count * label)").first()
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = None
    if 0 < n_positive < n_total:
        estimator = LogisticRegression(
            weightCol="count",
            regParam=L2_PENALTY / n_total,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        regression = estimator.fit(hasher.transform(weighted_df))
    return ProbabilityModel(hasher, regression, (n_positive + 1) / (n_total + 2))
