"""Join businesses with state incentive programs and contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from countyloom.catalog import job
from countyloom.functions.text import address_state, clean_text, phone_key
from countyloom.operators.joins import lookup_join
from countyloom.operators.ranking import mode_per_key
from countyloom.plans.county.exports import (
    get_first_records_by_state,
    newest_export,
    get_latest_export_records,
    read_exports,
    find_tables_without_key,
)
from countyloom.plans.county.lookup import get_normalized_counties
from countyloom.plans.county.master import (
    STATE_COLUMNS,
    build_state_profiles,
    with_defaults,
)
from countyloom.plans.places.directory import read_current_places
from countyloom.plans.places.matches import logged_records
from countyloom.sources.tables import read_table

INCENTIVE_COLUMNS = ("Program_Name", "Code", "Budget", "Contact_Email")


def state_ids_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each lowercased `state_name` in the county list to its most frequent `State_ID`."""
    counties = get_normalized_counties(read_table(spark, data_dir, "county_lookup"))
    name_id_pairs = counties.selectExpr("lower(State) AS state_name", "State_ID")
    return mode_per_key(name_id_pairs, ["state_name"], "State_ID")


@job
def places_with_incentives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each best-matched business with the master's program and contact for its state."""
    exports = read_exports(spark, data_dir)
    columns = [column for column in STATE_COLUMNS if column.name in INCENTIVE_COLUMNS]
    profiles = build_state_profiles(
        get_first_records_by_state(get_latest_export_records(exports)), columns=columns
    )
    states = state_ids_by_name(spark, data_dir).join(profiles, "State_ID", "left")
    incentives = with_defaults(
        states, find_tables_without_key(exports), columns, ["state_name", "State_ID"]
    )

    businesses = logged_records(spark, data_dir, top=1).select(
        "query_id", "Name", "Place_ID", address_state("Address").alias("state_name")
    )
    return lookup_join(businesses, incentives, ["state_name"]).drop("state_name")


@job
def contact_place_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each current contact by phone number to the business with the most ratings.

    The join key is the normalized ten-digit number. `candidates` counts the businesses that share
    it, which helps identify switchboard numbers.
    """
    place_columns = ("place_id", "name", "business_status", "lat", "lng")
    sort_key = "struct(total_ratings IS NULL, ~total_ratings, place_id)"
    places_by_phone = (
        read_current_places(spark, data_dir)
        .groupBy(phone_key("phone").alias("phone_key"))
        .agg(
            expr("count(*) AS candidates"),
            expr(f"min_by(struct({', '.join(place_columns)}), {sort_key}) AS best"),
        )
    )
    contacts = newest_export(read_table(spark, data_dir, "contacts"))
    contact_phones = contacts.select(
        "row_no", phone_key(clean_text("phone")).alias("phone_key")
    )
    return lookup_join(contact_phones, places_by_phone, ["phone_key"]).selectExpr(
        "row_no", "phone_key", "coalesce(candidates, 0) AS candidates", "best.*"
    )
