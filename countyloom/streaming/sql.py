"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from __future__ import annotations

from countyloom.functions.sql import fold, select
from countyloom.plans.county.sql import COUNTY_MASTER
from countyloom.plans.places.sql import ALL_CALLS, ALL_HITS, OBSERVATIONS

STREAM_COUNTY_MASTER = COUNTY_MASTER

STREAM_TOP_MATCHES = f"""
    SELECT hit.call_id AS search_call_id, rank, query_id, place_id, seen.call_id AS details_call_id,
        seen.name, rating, business_status
    FROM ({ALL_HITS}) hit JOIN ({OBSERVATIONS}) seen USING (place_id, runner_id)
    WHERE rank <= 5 AND place_id != ''
        AND seen.called_at BETWEEN hit.called_at AND hit.called_at + INTERVAL 60 SECOND
    QUALIFY row_number() OVER (
        PARTITION BY hit.call_id, rank ORDER BY seen.called_at, seen.call_id) = 1"""

STREAM_PLACE_CLOSURES = select(
    """SELECT place_id, last_status AS business_status, called_at AS last_open_at, closed_since
    FROM walked WHERE walked.business_status = 'OPERATIONAL' AND last_status != 'OPERATIONAL'
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY called_at DESC, call_id DESC) = 1""",
    walked=f"""SELECT *, lead(called_at) OVER place AS closed_since,
        last_value(business_status)
            OVER (place ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS last_status
        FROM ({OBSERVATIONS})
        WHERE business_status IN ('OPERATIONAL', 'CLOSED_TEMPORARILY', 'CLOSED_PERMANENTLY')
        WINDOW place AS (PARTITION BY place_id ORDER BY called_at, call_id)""",
)

STREAM_API_HEALTH = f"""
    SELECT endpoint, date_trunc('hour', called_at) AS hour_start, count(*) AS calls,
        count(*) FILTER (status IN ('OK', 'ZERO_RESULTS')) AS answered,
        count(*) FILTER (broken) AS broken_calls,
        count(*) FILTER (status = 'OVER_QUERY_LIMIT') AS over_quota,
        avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
    FROM ({ALL_CALLS}) GROUP BY ALL"""

STREAM_RUNNER_SESSIONS = select(
    f"""SELECT runner_id, min(submitted_at) AS started_at, max(submitted_at) AS ended_at,
        count(*) AS queries, count(*) FILTER ({fold("query_text")} IS NULL) AS blank_queries
    FROM numbered GROUP BY runner_id, session""",
    marked="""SELECT *, submitted_at - INTERVAL 30 MINUTE
        > lag(submitted_at) OVER (PARTITION BY runner_id ORDER BY submitted_at) AS opens
        FROM place_queries""",
    numbered="""SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY runner_id ORDER BY submitted_at) AS session
        FROM marked""",
)
