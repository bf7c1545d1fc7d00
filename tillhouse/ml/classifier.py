"""Logistic regression shared by all binary classification models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.sources.scratch import materialize

_HASH_BUCKETS = 1 << 12
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4


def with_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Fit on `train_df` and add the `probability` of the boolean `label_col` to `scoring_df`.

    Numeric features must be non-null and of moderate magnitude. Categorical features are hashed,
    which needs no vocabulary and handles null or unseen values. The L2 penalty is equivalent to a
    standard normal prior on each coefficient, so those of rare values shrink towards zero.

    Identical examples are aggregated into one weighted row. With only categorical features, each
    optimiser iteration therefore scans their distinct combinations, regardless of the input size.
    """
    feature_cols = [*numeric, *categorical]
    examples = materialize(
        train_df.groupBy(*feature_cols, label_col).agg(count("*").alias("weight"))
    )
    total, positives = examples.agg(
        sum_or_zero("weight"), sum_or_zero("weight", where=col(label_col))
    ).first()
    if positives in (0, total):
        return scoring_df.withColumn("probability", lit((positives + 1) / (total + 2)))

    encoder = (
        FeatureHasher(numFeatures=_HASH_BUCKETS) if categorical else VectorAssembler()
    )
    encoder.setParams(inputCols=feature_cols, outputCol="features")
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / total,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(
        encoder.transform(examples.withColumn("label", col(label_col).cast("double")))
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(encoder.transform(scoring_df)).select(
        *scoring_df.columns, probability
    )
