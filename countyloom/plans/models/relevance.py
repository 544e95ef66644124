"""Train a search hit relevance model on human relevance judgments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyloom.catalog import job
from countyloom.functions.text import words
from countyloom.operators.joins import lookup_join
from countyloom.operators.learning import FOLDS, cross_score
from countyloom.plans.places.directory import read_known_places
from countyloom.plans.places.search import HAS_ID, read_search_outcomes, get_top_hits
from countyloom.sinks.store import Store
from countyloom.sources.tables import read_table

# Character trigrams tolerate typos and missing spaces.
_NAME_TRIGRAMS = """transform(sequence(1, greatest(length(name_letters) - 2, 1)),
    start -> substr(name_letters, start, 3))"""


def _match_ratio_sql(tokens_col: str, text_col: str) -> str:
    return f"size(filter({tokens_col}, piece -> contains({text_col}, piece))) / greatest(size({tokens_col}), 1)"


# `for_kind` marks category queries such as "banks in Velmia"; other queries name one business.
_FEATURES = {
    "asks_for_kind": "int(for_kind)",
    "kind_matches": f"IF(for_kind, {_match_ratio_sql('singulars', 'kinds')}, 0)",
    "area_matches": f"IF(for_kind, {_match_ratio_sql('singulars', 'area')}, 0)",
    "name_matches": f"IF(for_kind, 0, pow({_match_ratio_sql('trigrams', 'query_letters')}, 2))",
    "query_explained": _match_ratio_sql("singulars", "description"),
    "list_length": "ln(found)",
    "stars": "IF(rating BETWEEN 0 AND 5, rating - 4, 0)",
}


def get_majority_labels(reviews: DataFrame) -> DataFrame:
    """Return each reviewed hit's `label`: 1 or 0 by majority vote, or null on a tie."""
    margin_sql = "count_if(relevant = 1) - count_if(relevant = 0)"
    label_sql = (
        f"CASE WHEN {margin_sql} > 0 THEN 1 WHEN {margin_sql} < 0 THEN 0 END AS label"
    )
    return reviews.groupBy("query_id", "place_id").agg(F.expr(label_sql))


def _with_features(hits: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    tokenized = hits.withColumns(
        {"query_words": words("query_text"), "name_words": words("name")}
    )
    prepared = tokenized.selectExpr(
        "*",
        "arrays_overlap(query_words, array('in', 'near')) AS for_kind",
        """transform(filter(query_words, word -> length(word) > 2),
            word -> trim(TRAILING 's' FROM word)) AS singulars""",
        "array_join(query_words, '') AS query_letters",
        "array_join(name_words, '') AS name_letters",
        "concat_ws(' ', name_letters, area, kinds) AS description",
    )
    return prepared.withColumn("trigrams", F.expr(_NAME_TRIGRAMS)).selectExpr(
        *passthrough_cols,
        "array_compact(array('rank ' || rank, business_status)) AS terms",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )


@job
def hit_relevance_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each top hit's probability of being relevant, a better signal than rank alone.

    The model is a logistic regression on the rank, how well the hit's name, address and types match
    the query, and the place's status and rating.
    """
    searches = read_search_outcomes(spark, data_dir)
    fold_sql = f"int(pmod(query_id, {FOLDS})) AS fold"
    hits = get_top_hits(searches, keep=["query_text", "found", fold_sql]).filter(HAS_ID)
    labels = get_majority_labels(read_table(spark, data_dir, "match_reviews"))
    places = read_known_places(spark, data_dir).selectExpr(
        "place_id",
        "business_status",
        "rating",
        "lower(address) AS area",
        "lower(concat_ws(' ', types)) AS kinds",
    )
    labelled_hits = hits.join(labels, ["query_id", "place_id"], "left")
    output_cols = ["query_id", "rank", "place_id", "label", "fold"]
    examples = _with_features(
        lookup_join(labelled_hits, places, ["place_id"], costly=True), output_cols
    )
    with Store.open(spark, output_dir, "hit_relevance_model").commit() as commit:
        return cross_score(examples, list(_FEATURES), commit).select(
            *output_cols, "score"
        )
