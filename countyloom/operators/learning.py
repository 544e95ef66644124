"""Out-of-fold prediction with Spark ML: each row is scored by a model trained on other folds."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    expr,
    lit,
    regexp_extract_all,
    zip_with,
)

from countyloom.functions.columns import ColumnOrName, typed_literal
from countyloom.sinks.store import Commit
from countyloom.workspace import checkpoint, save_with_metric, run_concurrently

FOLDS = 5

# Round predictions to this many decimals so that task completion order does not affect them.
DECIMALS = 6

_MIN_TASKS = 4
_ROWS_PER_TASK = 50_000

# Number of hashed term features in a scoring model.
_TERM_FEATURES = 1_024

# Regularization strength, expressed as a number of pseudo-rows in which a feature has no effect.
_PRIOR_ROWS = 3.0

log = logging.getLogger(__name__)


def assign_fold(key: ColumnOrName) -> Column:
    """Return a key's fold: the sum of its code points modulo the number of folds."""
    characters = regexp_extract_all(key, lit("(?s)."), 0)
    return aggregate(
        characters, lit(0), lambda acc, char: (acc + F.ascii(char)) % FOLDS
    )


def repartition_deterministically(
    rows: DataFrame, key: str, row_count: int
) -> DataFrame:
    """Partition and sort by the unique `key` so seeded sampling is reproducible on any cluster."""
    num_partitions = max(_MIN_TASKS, row_count // _ROWS_PER_TASK)
    return rows.repartition(num_partitions, key).sortWithinPartitions(key)


def term_marks(input_col: str, output_col: str, num_features: int) -> HashingTF:
    """Build a binary `HashingTF` over a row's terms, with no minimum frequency cutoff."""
    return HashingTF(
        inputCol=input_col, outputCol=output_col, numFeatures=num_features, binary=True
    )


def fit_penalised(
    estimator: Callable[..., Estimator], examples: DataFrame, strength: float = 1.0
) -> PipelineModel:
    """Fit a linear model with an L2 penalty scaled inversely to the number of training rows."""
    row_count = examples.count()
    # Each optimizer iteration runs a Spark job, so coalesce small inputs to limit task overhead.
    training = examples.select("features", "label").coalesce(
        row_count // _ROWS_PER_TASK + 1
    )
    penalised = estimator(
        regParam=strength * _PRIOR_ROWS / row_count, standardization=False
    )
    return PipelineModel([penalised.fit(training)])


def cross_predict(
    rows: DataFrame,
    featurizer: PipelineModel,
    fit: Callable[[DataFrame], PipelineModel],
    predict: Callable[[PipelineModel, DataFrame], DataFrame],
    commit: Commit,
) -> DataFrame:
    """Add `held_out`, the out-of-fold output of `predict`; null if no other fold has labels.

    `rows` must have a `fold` and a `label` (null if unknown), and `featurizer` adds `features`.
    The per-fold models are fitted concurrently with a full model on all labelled rows, which is
    saved together with the featurizer as the commit's `model`.
    """
    counts_sql = ", ".join(
        f"count_if(fold = {fold} AND label IS NOT NULL)" for fold in range(FOLDS)
    )
    # Clear the column metadata, which lists every hashed feature and would bloat each plan and task.
    examples = featurizer.transform(rows).select(*rows.columns, "features")
    examples = examples.withMetadata("features", {})
    examples, labelled_counts = save_with_metric(
        examples, checkpoint, expr(f"array({counts_sql})")
    )
    labelled = examples.filter("label IS NOT NULL")

    def predict_fold(fold: int) -> DataFrame:
        holdout = examples.filter(f"fold = {fold}")
        if labelled_counts[fold] == sum(labelled_counts):
            return holdout.select(*rows.columns, lit(None).alias("held_out"))
        model = fit(labelled.filter(f"fold != {fold}"))
        return predict(model, holdout).select(*rows.columns, "held_out")

    def save_full_model() -> None:
        if sum(labelled_counts):
            stages = [*featurizer.stages, *fit(labelled).stages]
            PipelineModel(stages).save(commit.new_folder("model"))

    steps = [save_full_model, *(partial(predict_fold, fold) for fold in range(FOLDS))]
    return checkpoint(
        reduce(DataFrame.union, run_concurrently(rows.sparkSession, steps)[1:])
    )


def report_quality(commit: Commit, **metrics: float | None) -> None:
    """Log a model's held-out metrics and record them as the commit's `quality`."""
    commit.progress["quality"] = metrics
    log.info("held-out quality of the model in %s: %s", commit.store.root, metrics)


def _predict_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    # Score from the coefficients directly: a freshly fitted model references its session, which is
    # no longer serializable once it has observed a metric.
    (regression,) = model.stages
    weights = typed_literal(regression.coefficients.toArray().tolist(), "array<double>")
    products = zip_with(
        vector_to_array(col("features")), weights, lambda x, weight: x * weight
    )
    log_odds = aggregate(products, lit(regression.intercept), lambda acc, x: acc + x)
    return rows.withColumn("held_out", F.round(1 / (1 + exp(-log_odds)), DECIMALS))


def cross_score(rows: DataFrame, numeric_cols: list[str], commit: Commit) -> DataFrame:
    """Add `score`, the out-of-fold probability of label 1 given `numeric_cols` and `terms`."""
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "term_marks"], outputCol="features"
    )
    featurizer = PipelineModel(
        [term_marks("terms", "term_marks", _TERM_FEATURES), assembler]
    )
    fit = partial(
        fit_penalised, partial(LogisticRegression, family="binomial", tol=1e-5)
    )
    scored = cross_predict(rows, featurizer, fit, _predict_probability, commit)
    scored = scored.withColumn("score", expr("coalesce(held_out, 0.5D)"))

    labelled = scored.filter("label IS NOT NULL")
    labelled_count = labelled.count()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(labelled) if labelled_count else None
    report_quality(commit, labelled=labelled_count, area_under_roc=auc)
    return scored
