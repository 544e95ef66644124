"""Predict closure status and business type to fill gaps in the place directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyloom.catalog import job
from countyloom.functions.text import words
from countyloom.operators.learning import cross_score, report_quality, assign_fold
from countyloom.operators.voting import cross_predict_by_vote
from countyloom.plans.places.directory import PRIMARY_TYPE, read_current_places
from countyloom.sinks.store import Store
from countyloom.workspace import checkpoint

_CLOSURE_FEATURES = {
    "has_rating": "int(rating IS NOT NULL)",
    "stars": "IF(rating BETWEEN 0 AND 5, rating - 4, 0)",
    "has_votes": "int(total_ratings IS NOT NULL)",
    "popularity": "log1p(greatest(total_ratings, 0))",
    "has_website": "int(coalesce(website, '') != '')",
    "has_phone": "int(coalesce(phone, '') != '')",
}


@job
def place_closure_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score how likely each business is to be permanently closed, to flag questionable leads.

    The model is a logistic regression on ratings, types, and the presence of a website and phone.
    Places are split into five folds, and each fold is scored by a model trained on the other four.
    """
    label_sql = "CASE business_status WHEN 'CLOSED_PERMANENTLY' THEN 1 WHEN 'OPERATIONAL' THEN 0 END"
    places = read_current_places(spark, data_dir).selectExpr(
        "place_id",
        f"{label_sql} AS label",
        "array_compact(coalesce(types, array())) AS terms",
        *(f"{expr} AS {name}" for name, expr in _CLOSURE_FEATURES.items()),
    )
    places = places.withColumn("fold", assign_fold("place_id"))
    with Store.open(spark, output_dir, "place_closure_model").commit() as commit:
        scored = cross_score(places, list(_CLOSURE_FEATURES), commit)
    return scored.select("place_id", "label", "fold", "score")


@job
def place_type_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each business's primary type from the words in its name.

    Each word votes for the types it co-occurs with, weighted by how informative it is, so rare
    types are recognized despite class imbalance. Places are split into five folds, and each fold is
    predicted by a model trained on the other four.
    """
    named_places = read_current_places(spark, data_dir).filter("name IS NOT NULL")
    places = named_places.select(
        "place_id", F.expr(PRIMARY_TYPE), assign_fold("place_id"), words("name")
    )
    places = checkpoint(places.toDF("place_id", "label", "fold", "terms"))
    with Store.open(spark, output_dir, "place_type_model").commit() as commit:
        predictions = cross_predict_by_vote(places, "place_id", commit)
        metrics = predictions.selectExpr(
            "count(label) AS labelled", "avg(int(label = predicted)) AS accuracy"
        )
        report_quality(commit, **metrics.first().asDict())
    return predictions.selectExpr(
        "place_id", "label", "fold", "predicted AS predicted_type"
    )
