"""Short-text classification by weighted term voting, using only joins and aggregations.

Each term votes for labels in proportion to how often it co-occurs with them. Votes are weighted by
the Kullback-Leibler divergence of the term's label distribution from the overall distribution, and
discounted for terms with few observations. An uninformative term such as a town name therefore has
little weight, while a term specific to a rare trade has a high weight. The model is a table, so
there is no limit on vocabulary size or the number of labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from countyloom.operators.joins import lookup_join
from countyloom.operators.learning import FOLDS
from countyloom.sinks.store import Commit
from countyloom.workspace import checkpoint

# Sentinel `fold` for rows that need not be held out, and for the model trained on all folds.
ALL_FOLDS = -1

# Added to every row. Its tiny vote makes the most frequent label the default prediction.
_BIAS_TERM = "''"
_EPSILON = 1e-6

# Smoothing constant: a term observed this many times gets half weight.
_HALF_WEIGHT_ROWS = 3

_EXPLODE_TERMS_SQL = f"explode(array_union(terms, array({_BIAS_TERM}))) AS term"


def learn_votes(df: DataFrame) -> DataFrame:
    """Compute the `vote` per `(fold, term, label)`, training each fold's model on the others."""
    model_folds = (
        f"explode(array_remove(sequence({ALL_FOLDS}, {FOLDS - 1}), fold)) AS fold"
    )
    counts = checkpoint(
        df.filter("label IS NOT NULL")
        .selectExpr("fold", "label", _EXPLODE_TERMS_SQL)
        .groupBy("fold", "label", "term")
        .count()
        .selectExpr(model_folds, "label", "term", "count")
        .groupBy("fold", "term", "label")
        .agg(expr("sum(count) AS together"))
        .withColumn("seen", expr("sum(together) OVER (PARTITION BY fold, term)"))
        .withColumn("share", expr("together / seen"))
    )
    priors = counts.filter(f"term = {_BIAS_TERM}").selectExpr(
        "fold", "label", "share AS overall"
    )
    divergence = "sum(CAST(share * ln(share / overall) AS decimal(15, 12)))"
    weight = f"{divergence} OVER (PARTITION BY fold, term) * (seen / (seen + {_HALF_WEIGHT_ROWS}))"
    vote = f"CAST(share * IF(term = {_BIAS_TERM}, {_EPSILON}, {weight}) AS decimal(18, 15)) AS vote"
    votes = lookup_join(counts, priors, ["fold", "label"])
    votes = votes.selectExpr("fold", "term", "label", vote)
    is_max_vote = expr("vote = max(vote) OVER (PARTITION BY fold, term)")
    return (
        votes.withColumn("loudest", is_max_vote)
        .filter(f"loudest OR term != {_BIAS_TERM}")
        .drop("loudest")
    )


def with_predicted_label(df: DataFrame, key: str, votes: DataFrame) -> DataFrame:
    """Add `predicted` to rows with a unique `key`, a `fold` and `terms`; null if no votes match."""
    row_terms = df.selectExpr(key, "fold", _EXPLODE_TERMS_SQL)
    predictions = (
        lookup_join(row_terms, votes, ["fold", "term"], "inner")
        .groupBy(key, "label")
        .agg(expr("sum(vote) AS total"))
        .groupBy(key)
        .agg(expr("min_by(label, struct(-total, label)) AS predicted"))
    )
    return df.join(predictions, key, "left")


def cross_predict_by_vote(df: DataFrame, key: str, commit: Commit) -> DataFrame:
    """Add out-of-fold predictions and save the vote table as the commit's `model`."""
    return checkpoint(
        with_predicted_label(df, key, commit.replace("model", learn_votes(df)))
    )
