"""The input tables, each stored as `<data_dir>/<name>.parquet`. All timestamps are UTC."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from countyloom.workspace import repartition_to_cores

STATE_ID = "state_id"


class ExportTable(NamedTuple):
    """A CSV table in a monthly export: its source name, landing table name and non-key columns."""

    name: str
    landed_as: str
    cells: tuple[str, ...]

    @property
    def member(self) -> str:
        """The file's name inside an archive."""
        return f"{self.name}.csv"

    @property
    def columns(self) -> tuple[str, ...]:
        """All expected columns, starting with the state id."""
        return (STATE_ID, *self.cells)


# The three export tables and their expected columns in addition to `state_id`.
PROGRAM = ExportTable(
    "program",
    "programs",
    (
        "name",
        "code",
        "summary",
        "websiteurl",
        "administrator",
        "fundingsource",
        "budget",
    ),
)
STATE_INFO = ExportTable(
    "state_info_content",
    "state_info",
    (
        "introduction",
        "history",
        "renewable_portfolio_standard",
        "organizations",
        "programs",
        "footnotes",
    ),
)
CONTACT = ExportTable(
    "contact",
    "contacts",
    (
        "first_name",
        "last_name",
        "organization_name",
        "phone",
        "email",
        "website_url",
        "address",
        "city",
        "zip",
    ),
)
EXPORT_TABLES = (PROGRAM, STATE_INFO, CONTACT)

_CALL_SCHEMA = """runner_id bigint, called_at timestamp_ntz, logged_at timestamp_ntz, elapsed_ms int,
    http_status int, failure string, error_text string, body string"""

SCHEMAS = (
    {
        "archive_pages": "page_id bigint, page_url string, captured_at timestamp_ntz, html string",
        "archive_downloads": """download_id bigint, url string, fetched_at timestamp_ntz,
        http_status int, failure string, content binary""",
        "lookup_files": "file_id bigint, file_path string, content binary",
        "county_lookup": """row_no bigint, county string, state_id string, state string, fips string,
        is_appalachian string""",
        "place_queries": """query_id bigint, runner_id bigint, submitted_at timestamp_ntz,
        query_text string, search_params map<string,string>, field_mask string,
        details_params map<string,string>""",
        "search_calls": f"call_id bigint, query_id bigint, {_CALL_SCHEMA}",
        "details_calls": f"call_id bigint, place_id string, field_mask string, {_CALL_SCHEMA}",
        "match_reviews": "review_id bigint, query_id bigint, place_id string, relevant int",
    }
    | {
        table.landed_as: "row_no bigint, export_month date, "
        + ", ".join(f"{column} string" for column in table.columns)
        for table in EXPORT_TABLES
    }
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and repartition it by id to spread expensive parsing across all cores."""
    df = read_table(spark, data_dir, name)
    return repartition_to_cores(df, df.columns[0])


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its stored schema, for jobs that need to detect missing columns."""
    return spark.read.parquet(table_path(data_dir, name))
