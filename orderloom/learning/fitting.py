"""Helpers to fit a model on labelled rows and score all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit

from orderloom.functions.sql_text import aggregate
from orderloom.operators.joins import lookup_join

# Hash categorical features into a fixed number of buckets, so model size does not depend on the data.
NUM_HASH_FEATURES = 512


def clipped_log1p(value: str, upper_bound: float) -> str:
    """Return SQL for ``log(1 + value)``, clipping the value to ``[0, upper_bound]`` to limit outlier influence."""
    return f"log1p(least(greatest({value}, 0), {upper_bound}))"


def indicator(condition: str) -> str:
    """Return SQL that evaluates to 1.0 if the condition is true, and 0.0 if it is false or null."""
    return f"if({condition}, 1D, 0D)"


def target_encode_sellers(
    shipments: DataFrame, outcomes: DataFrame, smoothing: float = 5
) -> DataFrame:
    """Return each order's mean and max leave-one-out seller target encoding, centered on the global mean.

    ``shipments`` holds distinct ``order_id`` and ``seller_id`` pairs, and ``outcomes`` holds the ``target``
    of the training orders. Both are read twice. An order's own target is excluded to prevent target leakage.
    Sellers with few orders are shrunk toward the mean, as if they had ``smoothing`` extra average orders.
    """
    labelled = outcomes.dropna(subset="target")
    residual = col("target") - labelled.agg(avg("target")).scalar()
    residuals_df = lookup_join(
        shipments, labelled.select("order_id", residual.alias("excess")), "order_id"
    )
    seller_stats = aggregate(
        residuals_df, ["seller_id"], total_excess="sum(excess)", orders="count(excess)"
    )
    other_order_count = f"orders - {indicator('excess IS NOT NULL')}"
    encoding = f"coalesce((total_excess - coalesce(excess, 0)) / ({other_order_count} + {smoothing}), 0)"
    return aggregate(
        lookup_join(residuals_df, seller_stats, "seller_id"),
        ["order_id"],
        mean_record=f"avg({encoding})",
        worst_record=f"max({encoding})",
    )


def with_ridge_prediction(
    df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Fit a ridge regression in one pass and add its prediction of ``label_col``, or 0 with no training rows."""
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        outputCol="_hashed",
        numFeatures=NUM_HASH_FEATURES,
    )
    features_df = _assemble_features(hasher.transform(df), [*numeric_cols, "_hashed"])
    train_df = features_df.dropna(subset=label_col)
    if (constant := _get_constant_prediction(train_df, label_col, 0.0)) is not None:
        return df.withColumn(output_col, lit(constant))
    regression = LinearRegression(
        featuresCol="_features",
        labelCol=label_col,
        predictionCol=output_col,
        solver="normal",
        standardization=False,
        regParam=0.001,
    )
    return (
        regression.fit(train_df).transform(features_df).select(*df.columns, output_col)
    )


def with_logistic_probability(
    df: DataFrame, label_col: str, numeric_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Fit a logistic regression and add the probability that ``label_col`` is 1, or 0.5 with no training rows."""
    train_df = _assemble_features(df.dropna(subset=label_col), numeric_cols)
    if (constant := _get_constant_prediction(train_df, label_col, 0.5)) is not None:
        return df.withColumn(output_col, lit(constant))
    model = LogisticRegression(
        featuresCol="_features", labelCol=label_col, regParam=0.001
    ).fit(train_df)
    weights = zip(numeric_cols, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (col(name) * weight for name, weight in weights), lit(model.intercept)
    )
    return df.withColumn(output_col, 1 / (1 + exp(-log_odds)))


def _assemble_features(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(input_cols), outputCol="_features").transform(
        df
    )


def _get_constant_prediction(
    train_df: DataFrame, label_col: str, default: float
) -> float | None:
    """Return the label if it is constant, ``default`` if there are no labels, or None if the labels vary."""
    min_label, max_label = train_df.agg(F.min(label_col), F.max(label_col)).first()
    if min_label != max_label:
        return None
    return default if min_label is None else min_label
