"""Predict inspection outcomes and citation penalties.

Both models are linear. Training rows with identical features are first aggregated into one weighted
row, which gives the same fit from a table that hardly grows with the data. Categorical features
such as industry are target-encoded through a lookup join, so their cardinality is not limited.
"""

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    substring,
)

from sitewarden.operators.joins import lookup_join
from sitewarden.plans.inspections import (
    current_inspections,
    loaded_before,
    with_violation_counts,
)
from sitewarden.workspace import materialize, materialize_as_table

# Target-encoding smoothing: shrink each category's mean by this many pseudo-rows at the global mean.
PRIOR_ROWS = 20
REGULARIZATION = 1e-4

# Fallback predictions for when there is no training data.
DEFAULT_PROBABILITY = 0.5
DEFAULT_PENALTY = 1000.0


def predict_violation_found(
    inspections: DataFrame, violations: DataFrame, trained_through: date
) -> DataFrame:
    """Predict the ``probability`` of a citation for inspections opened after ``trained_through``.

    A logistic regression is trained on inspections up to that date, using only features known at
    opening. ``cited`` is the actual outcome, included for model evaluation.
    """
    input_cols = ["insp_type", "naics_code", "nr_in_estab", "open_date"]
    current = current_inspections(inspections, *input_cols).dropna(subset="open_date")
    features = {
        **_categorical_features("insp_type", "naics_code"),
        **_log_count_features("nr_in_estab"),
        "sector": substring("naics_code", 1, 2),
    }
    examples = materialize(
        with_violation_counts(current, violations).select(
            "activity_nr",
            (col("violations") > 0).alias("cited"),
            (col("open_date") <= trained_through).alias("is_past"),
            *[expr.alias(name) for name, expr in features.items()],
        )
    )
    label = col("cited").cast("double")
    scored = _fit_and_score(
        examples, list(features), label, "binomial", DEFAULT_PROBABILITY
    )
    return scored.select("activity_nr", "cited", col("prediction").alias("probability"))


def predict_penalty(
    violations: DataFrame, inspections: DataFrame, trained_before: date
) -> DataFrame:
    """Predict the ``expected_penalty`` for each penalty published on or after ``trained_before``.

    Penalty factors are multiplicative, so the model is linear in the log of the penalty. It is
    trained on citations published before that date.
    """
    inspection_details = current_inspections(
        inspections, "nr_in_estab", "insp_type"
    ).drop("load_dt")
    penalized = lookup_join(
        violations.filter(col("initial_penalty") > 0), inspection_details, "activity_nr"
    )
    features = {
        **_categorical_features("viol_type", "gravity", "insp_type"),
        **_log_count_features("nr_in_estab"),
        **_log_count_features("nr_exposed"),
    }
    examples = materialize(
        penalized.select(
            "activity_nr",
            "citation_id",
            "initial_penalty",
            loaded_before(trained_before).alias("is_past"),
            *[expr.alias(name) for name, expr in features.items()],
        )
    )
    label = log("initial_penalty")
    fallback = math.log(DEFAULT_PENALTY)
    scored = _fit_and_score(examples, list(features), label, "gaussian", fallback)
    return scored.select(
        "activity_nr",
        "citation_id",
        "initial_penalty",
        exp("prediction").alias("expected_penalty"),
    )


def _categorical_features(*names: str) -> dict[str, Column]:
    return {name: coalesce(col(name).cast("string"), lit("unknown")) for name in names}


def _log_count_features(name: str) -> dict[str, Column]:
    """Return the rounded log of a count column and a missing-value indicator."""
    log_count = F.round(log(greatest(name, lit(1))), 1)
    return {name: log_count, f"no_{name}": col(name).isNull().cast("double")}


def _fit_and_score(
    examples: DataFrame,
    feature_cols: list[str],
    label: Column,
    family: str,
    fallback: float,
) -> DataFrame:
    """Fit a GLM on the ``is_past`` examples and return the others with a ``prediction``."""
    train_df = materialize_as_table(
        examples.filter("is_past")
        .groupBy(*feature_cols)
        .agg(avg(label).alias("label"), count("*").alias("weight"))
    )
    test_df = examples.filter(~col("is_past"))
    weighted_mean = F.sum(col("label") * col("weight")) / F.sum("weight")
    min_label, max_label, global_mean = train_df.agg(
        F.min("label"), F.max("label"), weighted_mean
    ).first()
    if min_label == max_label:
        return test_df.withColumn(
            "prediction", lit(fallback if min_label is None else min_label)
        )

    smoothed_effect = F.sum((col("label") - global_mean) * col("weight")) / (
        F.sum("weight") + PRIOR_ROWS
    )
    categorical_cols = [name for name, dtype in train_df.dtypes if dtype == "string"]
    encodings = {
        name: train_df.groupBy(name).agg(smoothed_effect.alias("effect"))
        for name in categorical_cols
    }

    def assemble_features(df: DataFrame) -> DataFrame:
        for name, encoding in encodings.items():
            df = lookup_join(df, encoding, name)
            df = df.withColumn(name, coalesce("effect", lit(0.0))).drop("effect")
        return VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            df
        )

    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=REGULARIZATION, tol=1e-3
    ).fit(materialize(assemble_features(train_df)))
    return model.transform(assemble_features(test_df))
