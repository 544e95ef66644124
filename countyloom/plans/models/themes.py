"""Cluster the current programs into themes using only their text."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    explode,
    expr,
    lit,
    nullif,
)

from countyloom.catalog import job
from countyloom.functions.columns import typed_literal
from countyloom.functions.text import NOT_SPECIFIED, strip_tags, words
from countyloom.operators.joins import lookup_join
from countyloom.operators.learning import DECIMALS, repartition_deterministically
from countyloom.operators.ranking import top_per_key
from countyloom.plans.county.programs import (
    read_current_programs,
    read_distinct_counties,
)
from countyloom.workspace import checkpoint, save_with_metric

NO_THEME = "unclassified"

# K-means alone tends to miss small themes, so over-cluster by this factor and then merge.
_CLUSTERS_PER_THEME = 16

# Weighted words are feature-hashed into a vector of this length. Each word maps to several indices
# with pseudo-random signs, which keeps words distinct and approximately preserves distances.
_DIMENSIONS = 256
_HASHES_PER_WORD = 4

# The document frequency at which a word gets about half weight, and the weight factor for a word
# that never appears in both the name and the summary of the same program.
_HALF_WEIGHT_PROGRAMS = 3
_UNCORROBORATED_WEIGHT = 0.3

# A theme is named after its top-weighted words that reach this fraction of the highest weight.
_THEME_NAME_WORDS = 3
_THEME_NAME_WEIGHT = 0.5


def _compute_word_weights(programs: DataFrame, program_count: int) -> DataFrame:
    """Compute a `weight` per program `code` and `word`, dropping words unique to one program."""
    stop_words = typed_literal(
        StopWordsRemover.loadDefaultStopWords("english"), "array<string>"
    )
    fields = (strip_tags(nullif("name", lit(NOT_SPECIFIED))), col("summary"))
    field_tokens = array(*(array_except(words(field), stop_words) for field in fields))
    occurrences = checkpoint(
        programs.select("code", explode(field_tokens).alias("words"))
        .selectExpr(
            "code", "explode(words) AS word", "1 / sqrt(size(words)) AS prominence"
        )
        .groupBy("code", "word")
        .agg(expr("sum(prominence) AS prominence"), expr("count(*) > 1 AS echoed"))
    )
    smoothed_count_sql = f"(count(*) + {_HALF_WEIGHT_PROGRAMS})"
    adjusted_idf_sql = f"""pow(ln(1 + {program_count} / count(*)), 2) * (count(*) - 1) / {smoothed_count_sql}
        * ({_UNCORROBORATED_WEIGHT} + count_if(echoed) / {smoothed_count_sql}) AS telling"""
    shared_words = (
        occurrences.groupBy("word").agg(expr(adjusted_idf_sql)).filter("telling > 0")
    )
    weight_sql = "CAST(prominence * telling AS decimal(13, 9)) AS weight"
    return lookup_join(occurrences, shared_words, ["word"], "inner").selectExpr(
        "code", "word", weight_sql
    )


def _build_unit_vectors(word_weights: DataFrame) -> DataFrame:
    hashes_sql = f"explode(transform(sequence(1, {_HASHES_PER_WORD}), n -> xxhash64(n, word))) AS draw"
    values_sql = f"transform(sequence(0L, {_DIMENSIONS - 1}), at -> coalesce(double(sums[at]), 0))"
    hashed_vectors = (
        word_weights.selectExpr("code", "weight", hashes_sql)
        .groupBy("code", expr(f"pmod(draw, {_DIMENSIONS}) AS place"))
        .agg(expr("sum(IF(draw < 0, -weight, weight)) AS value"))
        .groupBy("code")
        .agg(expr("map_from_entries(collect_list(struct(place, value))) AS sums"))
        .select("code", array_to_vector(expr(values_sql)).alias("folded"))
    )
    return (
        Normalizer(inputCol="folded", outputCol="features")
        .transform(hashed_vectors)
        .drop("folded")
    )


def _generate_theme_names(word_weights: DataFrame, assignments: DataFrame) -> DataFrame:
    totals = word_weights.join(assignments, "code").groupBy("theme_id", "word")
    totals = totals.agg(expr("sum(weight) AS weight"))
    top_words = top_per_key(
        totals, ["theme_id"], ["weight DESC", "word"], _THEME_NAME_WORDS
    )
    words_by_theme = top_words.groupBy("theme_id").agg(
        expr("sort_array(collect_list(struct(rank, word, weight))) AS top")
    )
    name_words_sql = (
        f"filter(top, one -> one.weight >= {_THEME_NAME_WEIGHT} * top[0].weight)"
    )
    return words_by_theme.selectExpr(
        "theme_id", f"array_join({name_words_sql}.word, ' ') AS theme"
    )


def _merge_clusters(
    centres: np.ndarray, sizes: np.ndarray, num_groups: int
) -> list[int]:
    """Merge clusters by Ward's minimum variance method and return each one's 1-based group id."""
    labels = np.arange(len(sizes))
    while len(active := np.flatnonzero(sizes)) > num_groups:
        points, weights = centres[active], sizes[active]
        squared_norms = (points**2).sum(axis=1)
        squared_distances = (
            squared_norms[:, None] + squared_norms - 2 * points @ points.T
        )
        costs = np.round(
            squared_distances / (1 / weights[:, None] + 1 / weights), DECIMALS
        )
        np.fill_diagonal(costs, np.inf)
        dst, src = active[list(np.unravel_index(costs.argmin(), costs.shape))]
        centres[dst] = np.average(
            centres[[dst, src]], axis=0, weights=sizes[[dst, src]]
        )
        sizes[dst], sizes[src], labels[labels == src] = sizes[dst] + sizes[src], 0, dst
    return (np.searchsorted(active, labels).clip(max=len(active) - 1) + 1).tolist()


def _cluster_vectors(vectors: DataFrame, themes: int) -> DataFrame:
    # The block solver fails when there are fewer distinct vectors than clusters.
    model = KMeans(k=themes * _CLUSTERS_PER_THEME, seed=0, maxIter=8, solver="row").fit(
        vectors
    )
    centres = np.array(model.clusterCenters())
    sizes = np.array(model.summary.clusterSizes)
    cluster_to_theme = _merge_clusters(centres, sizes, themes)
    theme_id = typed_literal(cluster_to_theme, "array<int>")[col("prediction")].alias(
        "theme_id"
    )
    return model.transform(vectors).select("code", theme_id)


def with_themes(programs: DataFrame, themes: int) -> DataFrame:
    """Add `theme_id` and `theme` to programs keyed by `code`, using k-means on name and summary.

    A word's weight is higher when its document frequency is low, its field is short, and it often
    appears in both a name and its summary. This downweights boilerplate. Very rare words, such as
    proper names, are also downweighted. A program that shares no word with any other gets theme 0.
    """
    output_cols = ["code", "state_key", "name", "budget"]
    programs, row_count = save_with_metric(
        programs.select(*output_cols, "summary"), checkpoint, count("*")
    )
    word_weights = _compute_word_weights(programs, row_count)
    vectors = checkpoint(
        repartition_deterministically(
            _build_unit_vectors(word_weights), "code", row_count
        )
    )
    if vectors.isEmpty():
        return programs.selectExpr(
            *output_cols, "0 AS theme_id", f"'{NO_THEME}' AS theme"
        )

    assignments = checkpoint(_cluster_vectors(vectors, themes))
    named_assignments = lookup_join(
        assignments, _generate_theme_names(word_weights, assignments), ["theme_id"]
    )
    themed_programs = programs.select(*output_cols).join(
        named_assignments, "code", "left"
    )
    return themed_programs.fillna({"theme_id": 0, "theme": NO_THEME})


@job
def program_themes(spark: SparkSession, data_dir: str, themes: int = 12) -> DataFrame:
    """Cluster the current programs into themes, each named after its top-weighted words."""
    return with_themes(read_current_programs(spark, data_dir), themes)


@job
def county_theme_mix(spark: SparkSession, data_dir: str, themes: int = 12) -> DataFrame:
    """Return, for each county, the count, share and budget of its state's programs by theme."""
    per_state = (
        with_themes(read_current_programs(spark, data_dir), themes)
        .groupBy(expr("state_key AS state_id"), "theme")
        .agg(expr("count(*) AS programs"), expr("sum(budget) AS budget_total"))
        .withColumn(
            "share", expr("programs / sum(programs) OVER (PARTITION BY state_id)")
        )
    )
    county_themes = lookup_join(
        read_distinct_counties(spark, data_dir), per_state, ["state_id"], "inner"
    )
    return county_themes.select("fips", "county", *per_state.columns)
