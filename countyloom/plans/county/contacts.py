"""Match program administrators to contacts and resolve contact identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, lower, nullif, when

from countyloom.catalog import job
from countyloom.functions.numbers import UNKNOWN_STATE, state_key
from countyloom.functions.text import clean_text, phone_key
from countyloom.operators.graph import group_by_shared_keys
from countyloom.operators.joins import lookup_join
from countyloom.operators.similarity import closest_match
from countyloom.plans.county.exports import newest_export
from countyloom.sources.tables import read_table


def _organization_names(df: DataFrame, column: str, alias: str) -> DataFrame:
    names = newest_export(df).select(
        "row_no", state_key("state_id"), lower(clean_text(column))
    )
    is_valid = f"state_key != {UNKNOWN_STATE} AND {alias} != ''"
    return names.toDF("row_no", "state_key", alias).filter(is_valid)


@job
def administrator_contact_match(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each administrator to a contact in the same state by organization name.

    Names from the latest exports are cleaned and lowercased, and the closest one within an edit
    distance of `max_edits` is selected. Ties go to the first contact in file order. The match
    columns are null for unmatched administrators.
    """
    programs = read_table(spark, data_dir, "programs")
    administrators = (
        _organization_names(programs, "administrator", "administrator")
        .groupBy("state_key", "administrator")
        .agg(expr("count(*) AS programs"))
    )
    contacts = read_table(spark, data_dir, "contacts")
    matches = closest_match(
        administrators,
        _organization_names(contacts, "organization_name", "organization"),
        by=["state_key"],
        texts=("administrator", "organization"),
        prefer=["row_no"],
        max_edits=max_edits,
    )
    return administrators.join(
        matches, ["state_key", "administrator"], "left"
    ).selectExpr(
        *administrators.columns, "row_no AS contact_row_no", "organization", "distance"
    )


@job
def contact_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contact records that refer to the same person across all exports.

    Records are linked by a shared email, or by a shared last name and phone. A phone number alone
    is not enough, since it may be a switchboard. Each record is returned with the row numbers of
    its group's first and latest records.
    """
    email, last_name = (lower(clean_text(column)) for column in ("email", "last_name"))
    contacts = read_table(spark, data_dir, "contacts").select(
        "row_no",
        "export_month",
        when(email.contains("@"), email).alias("email"),
        concat(phone_key(clean_text("phone")), nullif(last_name, lit(""))).alias(
            "desk"
        ),
    )
    records = group_by_shared_keys(
        contacts, "row_no", ["email", "desk"], "person_row_no"
    )
    persons = records.groupBy("person_row_no").agg(
        expr("count(*) AS records"),
        expr(
            "min_by(row_no, struct(-unix_date(export_month), row_no)) AS latest_row_no"
        ),
    )
    return lookup_join(records, persons, ["person_row_no"]).select(
        "row_no", *persons.columns
    )
