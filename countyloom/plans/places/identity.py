"""Entity resolution: identify place ids that refer to the same business."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from countyloom.catalog import job
from countyloom.functions.text import fold_text, phone_key
from countyloom.operators.graph import resolve_pointer_chains, group_by_shared_keys
from countyloom.operators.joins import lookup_join
from countyloom.plans.places.directory import IS_CURRENT, read_known_places
from countyloom.workspace import checkpoint


@job
def place_id_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stored id through its replacement chain to the current id, or flag a cycle.

    An id is replaced when the service's latest response for it returned a different id. `hops`
    counts the replacements.
    """
    places = checkpoint(
        read_known_places(spark, data_dir).select("place_id", "returned_id")
    )
    resolved_ids = resolve_pointer_chains(
        places.filter(f"NOT {IS_CURRENT}").toDF("node", "target")
    )
    current_ids = places.filter(IS_CURRENT).selectExpr(
        "place_id", "place_id AS final_id", "0 AS hops", "false AS circular"
    )
    return current_ids.union(
        resolved_ids.selectExpr("node", "target", "int(hops)", "circular")
    )


@job
def place_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group place ids that are transitively linked by phone number, or by name and address.

    Each group is identified by its lowest id. An unmatched place forms a group of one.
    """
    # Normalized text contains no newlines, so a newline is a safe delimiter.
    name_address_key = concat(fold_text("name"), lit("\n"), fold_text("address"))
    places = read_known_places(spark, data_dir).select(
        "place_id", phone_key("phone"), name_address_key
    )
    match_keys = ["phone", "premises"]
    grouped = group_by_shared_keys(
        places.toDF("place_id", *match_keys), "place_id", match_keys, "group_id"
    )
    group_sizes = grouped.groupBy("group_id").count().filter("count > 1")
    return lookup_join(grouped, group_sizes, ["group_id"]).selectExpr(
        "place_id", "group_id", "coalesce(count, 1) AS group_size"
    )
