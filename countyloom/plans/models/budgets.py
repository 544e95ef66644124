"""Estimate budgets for programs that have no numeric budget."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_union, concat, expr, lit, transform

from countyloom.catalog import job
from countyloom.functions.text import words
from countyloom.operators.learning import (
    DECIMALS,
    cross_predict,
    fit_penalised,
    report_quality,
    term_marks,
    assign_fold,
)
from countyloom.plans.county.programs import read_current_programs
from countyloom.sinks.store import Store

# Hash space sizes for the state and funding source, the name, and the other text fields. Each group
# is hashed separately so that a state never collides with a word.
_FEATURE_DIMENSIONS = {"facts": 1 << 14, "name_words": 1 << 12, "text_words": 1 << 12}

# Downweight summary and administrator tokens, which are mostly boilerplate.
_TEXT_SCALE = 0.25


def _build_term_columns() -> dict[str, Column]:
    categorical_sql = "array_compact(array('funding: ' || lower(fundingsource), 'state: ' || state_key))"
    admin_tokens = transform(
        words("administrator"), lambda word: concat(lit("office: "), word)
    )
    text_tokens = array_union(words("summary"), admin_tokens)
    return dict(
        zip(_FEATURE_DIMENSIONS, (expr(categorical_sql), words("name"), text_tokens))
    )


def _build_featurizer() -> PipelineModel:
    hashers = [
        term_marks(name, f"{name}_marks", size)
        for name, size in _FEATURE_DIMENSIONS.items()
    ]
    *unscaled_cols, text_col = (stage.getOutputCol() for stage in hashers)
    scales = [_TEXT_SCALE] * _FEATURE_DIMENSIONS["text_words"]
    scaler = ElementwiseProduct(
        scalingVec=scales, inputCol=text_col, outputCol="scaled"
    )
    assembler = VectorAssembler(
        inputCols=[*unscaled_cols, "scaled"], outputCol="features"
    )
    return PipelineModel([*hashers, scaler, assembler])


def _fit(examples: DataFrame) -> PipelineModel:
    # Spark divides the penalty by the label stddev, which would over-regularize small states.
    label_stddev = examples.selectExpr("stddev_pop(label)").first()[0]
    return fit_penalised(
        partial(LinearRegression, solver="l-bfgs", maxIter=40), examples, label_stddev
    )


def _predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    # Clamp the prediction so that its exponential is a positive, finite double.
    log_budget = expr(f"round(greatest(least(prediction, 700), -700), {DECIMALS})")
    return model.transform(rows).withColumn("held_out", log_budget)


@job
def budget_estimate_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate every current program's budget from its text, funding source and state.

    The model is a ridge regression on the log of the known budgets. Every word and state has a
    hashed feature, so a state with few programs keeps its own baseline regardless of dataset size.
    """
    programs = read_current_programs(spark, data_dir).select(
        "code",
        expr("IF(budget > 0, budget, NULL) AS known_budget"),
        expr("ln(known_budget) AS label"),
        assign_fold("code").alias("fold"),
        *(terms.alias(name) for name, terms in _build_term_columns().items()),
    )
    with Store.open(spark, output_dir, "budget_estimate_model").commit() as commit:
        predictions = cross_predict(
            programs, _build_featurizer(), _fit, _predict, commit
        )
        metrics = predictions.selectExpr(
            "count(label) AS labelled",
            "sqrt(avg(pow(held_out - label, 2))) AS log_error",
            "stddev_pop(label) AS log_spread",
        )
        report_quality(commit, **metrics.first().asDict())
    return predictions.selectExpr(
        "code", "known_budget", "fold", "exp(held_out) AS estimated_budget"
    )
