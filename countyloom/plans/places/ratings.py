"""Rating statistics and rankings by business type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from countyloom.catalog import job
from countyloom.functions.text import NOT_AVAILABLE, address_state
from countyloom.operators.quantiles import exact_median
from countyloom.operators.ranking import top_per_key
from countyloom.plans.places.directory import PRIMARY_TYPE, read_current_places
from countyloom.workspace import checkpoint


@job
def place_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute place, closure, phone and website counts and rating statistics per business type.

    A place is counted under each of its types, or under `N/A` if it has none.
    """
    exploded_places = read_current_places(spark, data_dir).selectExpr(
        "*", "explode_outer(array_distinct(array_compact(types))) AS place_type"
    )
    counts_by_rating = checkpoint(
        exploded_places.fillna({"place_type": NOT_AVAILABLE})
        .groupBy("place_type", "rating")
        .agg(
            expr("count(*) AS places"),
            expr("count_if(business_status = 'CLOSED_PERMANENTLY') AS closed"),
            expr("count_if(phone != '') AS with_phone"),
            expr("count_if(website != '') AS with_website"),
            expr(
                "sum(double(total_ratings)) FILTER (WHERE total_ratings > 0) AS votes"
            ),
        )
    )
    count_cols = ("places", "closed", "with_phone", "with_website")
    weight_cols = {"mean_rating": "places", "weighted_rating": "votes"}
    type_stats = counts_by_rating.groupBy("place_type").agg(
        *(expr(f"sum({name}) AS {name}") for name in count_cols),
        *(
            expr(
                f"sum(rating * {weight}) / sum(nvl2(rating, {weight}, NULL)) AS {name}"
            )
            for name, weight in weight_cols.items()
        ),
    )
    medians = exact_median(counts_by_rating, ["place_type"], "rating", "places")
    return type_stats.join(medians, "place_type", "left").selectExpr(
        "place_type",
        *count_cols,
        "mean_rating",
        "median AS median_rating",
        "weighted_rating",
    )


@job
def top_rated_places(
    spark: SparkSession, data_dir: str, top: int = 10, min_ratings: int = 10
) -> DataFrame:
    """Return the `top` highest-rated operational businesses per state and primary type.

    The primary type is a place's first type, and the state is parsed from its address. A business
    needs at least `min_ratings` ratings to qualify. Ties are broken by the higher rating count.
    """
    eligible_places = (
        read_current_places(spark, data_dir)
        .filter(f"business_status = 'OPERATIONAL' AND total_ratings >= {min_ratings}")
        .withColumns(
            {"state": address_state("address"), "primary_type": expr(PRIMARY_TYPE)}
        )
        .dropna(subset=["rating", "state", "primary_type"])
    )
    order_by = ["rating DESC", "total_ratings DESC", "place_id"]
    return top_per_key(
        eligible_places, ["state", "primary_type"], order_by, top
    ).select(
        "state", "primary_type", "rank", "place_id", "name", "rating", "total_ratings"
    )
