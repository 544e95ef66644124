"""DuckDB reference queries that compute the county jobs' expected output from the input tables."""

from __future__ import annotations

from countyloom.functions.sql import (
    cell,
    clean,
    components,
    number,
    phone,
    select,
    title,
    trim,
    verbatim,
    whole,
)
from countyloom.plans.county.history import TRACKED_COLUMNS

_STATE_KEY = f"coalesce({whole('state_id')}, -1)"
_VALID_FIPS = r"coalesce(regexp_full_match(FIPS, '\d{5}') AND FIPS != '00000', false)"


def _latest_export_sql(table: str) -> str:
    return (
        f"(FROM {table} WHERE export_month = (SELECT max(export_month) FROM {table}))"
    )


def _first_per_state_sql(table: str) -> str:
    return f"""SELECT *, {_STATE_KEY} AS state_key FROM {table}
        QUALIFY row_number() OVER (PARTITION BY export_month, state_key ORDER BY row_no) = 1"""


_NORMALIZED_LOOKUP = f"""
    SELECT row_no, {title("county_text")} AS County, {whole("raw.state_id")} AS State_ID,
        CASE WHEN length(code) >= 5 THEN code
            WHEN code[1] IN ('+', '-') THEN code[1] || lpad(code[2:], 4, '0')
            ELSE lpad(code, 5, '0') END AS FIPS,
        {title("state_text")} AS State, {cell("raw.is_appalachian")} AS Is_Appalachian
    FROM (SELECT *, {trim(cell("county"))} AS county_text, {trim(cell("state"))} AS state_text,
        {trim(cell("fips"))} AS code FROM county_lookup) raw"""

COUNTY_LOOKUP_LOAD = f"""SELECT row_number() OVER (ORDER BY row_no) AS ID, *
    FROM ({_NORMALIZED_LOOKUP}) WHERE State_ID IS NOT NULL"""

_MASTER_VALUES = {
    "ID": "l.ID",
    "County": "coalesce(l.County, 'Not Specified')",
    "State_ID": "l.State_ID",
    "FIPS": "coalesce(l.FIPS, '')",
    "State": "coalesce(l.State, 'Not Specified')",
    "Program_Name": verbatim("p.name"),
    "Code": verbatim("p.code"),
    "Program_Website_URL": clean("p.websiteurl"),
    "Program_Summary": clean("p.summary"),
    "State_Info_Intro": clean("i.introduction"),
    "State_Info_History": clean("i.history"),
    "Renewable_Portfolio_Standard": clean("i.renewable_portfolio_standard"),
    "Administrator": clean("p.administrator"),
    "Funding_Source": clean("p.fundingsource"),
    "Budget": f"coalesce({number(clean('p.budget'))}, 0)",
    "Organizations": clean("i.organizations"),
    "Contact_First_Name": verbatim("c.first_name"),
    "Contact_Last_Name": verbatim("c.last_name"),
    "Contact_Organization_Name": clean("c.organization_name"),
    "Contact_Phone": clean("c.phone"),
    "Contact_Email": clean("c.email"),
    "Contact_Website_URL": clean("c.website_url"),
    "Contact_Address": clean("c.address"),
    "Contact_City": clean("c.city"),
    "Contact_Zip": clean("c.zip"),
    "Is_Appalachian": "coalesce(l.Is_Appalachian, 'Not Specified')",
}
_MASTER_COLUMNS = ", ".join(
    f"{expr} AS {name}" for name, expr in _MASTER_VALUES.items()
)
_TABLE_ALIASES = {"p": "programs", "i": "state_info", "c": "contacts"}


def _master_join_sql(columns: str, source_template: str = "{table}") -> str:
    joins = " ".join(
        f"LEFT JOIN {alias} ON {alias}.state_key = l.State_ID"
        for alias in _TABLE_ALIASES
    )
    first_record_ctes = {
        alias: _first_per_state_sql(
            _latest_export_sql(source_template.format(table=table))
        )
        for alias, table in _TABLE_ALIASES.items()
    }
    return select(
        f"SELECT {columns} FROM l {joins}", l=COUNTY_LOOKUP_LOAD, **first_record_ctes
    )


COUNTY_MASTER = _master_join_sql(_MASTER_COLUMNS)

MASTER_PREVIEW = f"SELECT * FROM ({COUNTY_MASTER}) ORDER BY ID LIMIT 5"

COUNTY_MASTER_LINEAGE = _master_join_sql(
    """l.ID, l.State_ID AS lookup_state_id, l.row_no AS lookup_row_no, p.row_no AS program_row_no,
    i.row_no AS info_row_no, c.row_no AS contact_row_no, p.state_key AS state_id_master,
    i.state_key AS state_id_stateinfo, c.state_key AS state_id"""
)

_SOURCE_COLUMNS = {
    "Program_Name": "p.name",
    "Code": "p.code",
    "Program_Website_URL": "p.websiteurl",
    "Program_Summary": "p.summary",
    "State_Info_Intro": "i.introduction",
    "State_Info_History": "i.history",
    "Renewable_Portfolio_Standard": "i.renewable_portfolio_standard",
    "Administrator": "p.administrator",
    "Funding_Source": "p.fundingsource",
    "Budget": "p.budget",
    "Organizations": "i.organizations",
} | {name: f"c.{name[8:]}" for name in _MASTER_VALUES if name.startswith("Contact_")}


def _column_profile_sql(position: int, name: str) -> str:
    data_type = {"ID": "bigint", "State_ID": "bigint", "Budget": "double"}.get(
        name, "string"
    )
    defaults = {"bigint": "NULL", "double": "0", "string": "'', 'Not Specified'"}[
        data_type
    ]
    return f"""SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
        count(joined_{name}) AS joined_non_null, count(*) - count({name}) AS final_nulls,
        count(*) FILTER ({name} IN ({defaults})) AS final_defaults FROM master"""


MASTER_NULL_PROFILE = select(
    " UNION ALL ".join(
        _column_profile_sql(*column) for column in enumerate(_MASTER_VALUES, 1)
    ),
    master=_master_join_sql(
        _MASTER_COLUMNS
        + "".join(
            f", {cell(_SOURCE_COLUMNS[name]) if name in _SOURCE_COLUMNS else f'l.{name}'} AS joined_{name}"
            for name in _MASTER_VALUES
        )
    ),
)


def _changed_columns_sql(column_names: tuple[str, ...]) -> str:
    diff_exprs = (
        f"CASE WHEN old.{name} != new.{name} THEN '{name}' END" for name in column_names
    )
    return f"concat_ws(',', {', '.join(diff_exprs)})"


COUNTY_MASTER_UPSERT = select(
    f"""SELECT ID, new.State_ID, new.FIPS, new.Code, new.Budget,
        if({_changed_columns_sql(tuple(_MASTER_VALUES))} = '', 'unchanged', 'updated') AS action,
        {_changed_columns_sql(tuple(_MASTER_VALUES))} AS changed_columns
    FROM old JOIN new USING (ID)""",
    old=_master_join_sql(
        _MASTER_COLUMNS,
        "(FROM {table} WHERE export_month < (SELECT max(export_month) FROM {table}))",
    ),
    new=COUNTY_MASTER,
)

COUNTY_MASTER_BACKFILL = select(
    f"""SELECT export_month, ID, State_ID, Code, Budget, Organizations, Contact_Email FROM (
        SELECT l.export_month, {_MASTER_COLUMNS} FROM l
        LEFT JOIN p ON p.state_key = l.State_ID AND p.export_month = l.export_month
        LEFT JOIN i ON i.state_key = l.State_ID AND i.export_month = l.export_month
        LEFT JOIN c ON c.state_key = l.State_ID AND c.export_month = l.export_month)""",
    months=" UNION ".join(
        f"SELECT export_month FROM {table}" for table in _TABLE_ALIASES.values()
    ),
    l=f"""SELECT *, unnest((SELECT list(export_month) FROM months)) AS export_month
        FROM ({COUNTY_LOOKUP_LOAD})""",
    **{alias: _first_per_state_sql(table) for alias, table in _TABLE_ALIASES.items()},
)

STATE_JOIN_COVERAGE = select(
    """SELECT *, greatest(program_rows - 1, 0) + greatest(info_rows - 1, 0)
            + greatest(contact_rows - 1, 0) AS discarded_rows,
        least(lookup_rows, program_rows, info_rows, contact_rows) > 0 AS complete
    FROM (SELECT state_key, count(*) FILTER (source = 'l') AS lookup_rows,
        count(*) FILTER (source = 'p') AS program_rows, count(*) FILTER (source = 'i') AS info_rows,
        count(*) FILTER (source = 'c') AS contact_rows FROM keys GROUP BY state_key)""",
    keys=f"SELECT State_ID AS state_key, 'l' AS source FROM ({COUNTY_LOOKUP_LOAD})"
    + "".join(
        f" UNION ALL SELECT {_STATE_KEY}, '{alias}' FROM {_latest_export_sql(table)}"
        for alias, table in _TABLE_ALIASES.items()
    ),
)

LOOKUP_QUARANTINE = select(
    f"""SELECT row_no, 'BAD_STATE_ID' AS reason, raw.state_id AS raw_value
        FROM listed WHERE State_ID IS NULL
    UNION ALL SELECT row_no, 'NO_COUNTY', raw.county FROM listed WHERE coalesce(County, '') = ''
    UNION ALL SELECT row_no, 'NO_STATE', raw.state FROM listed WHERE coalesce(State, '') = ''
    UNION ALL SELECT row_no, 'BAD_FIPS', raw.fips FROM listed WHERE NOT {_VALID_FIPS}
    UNION ALL SELECT row_no, 'STATE_MISMATCH', raw.state FROM listed JOIN usual USING (State_ID)
        WHERE listed.State NOT IN ('', usual.State)""",
    listed=f"SELECT n.*, raw FROM ({_NORMALIZED_LOOKUP}) n JOIN county_lookup raw USING (row_no)",
    usual="""SELECT State_ID, State FROM listed WHERE State != '' GROUP BY State_ID, State
        QUALIFY row_number() OVER (PARTITION BY State_ID ORDER BY count(*) DESC, State) = 1""",
)

_FIPS_MAPPINGS = f"""SELECT FIPS, State_ID, County, count(*) AS support FROM ({COUNTY_LOOKUP_LOAD})
    WHERE County != '' AND {_VALID_FIPS} GROUP BY ALL"""

FIPS_CONFLICTS = f"""
    SELECT FIPS AS fips, count(*) OVER code AS readings,
        (sum(support) OVER code)::BIGINT AS lookup_rows,
        State_ID AS state_id, County AS county, support AS agreeing_rows
    FROM ({_FIPS_MAPPINGS}) WINDOW code AS (PARTITION BY FIPS)
    QUALIFY readings > 1 AND row_number() OVER (code ORDER BY support DESC, State_ID, County) = 1"""


def _edit_distance_sql(left: str, right: str) -> str:
    # DuckDB's levenshtein counts bytes, so first map each distinct character to a single byte.
    distinct_chars = f"list_sort(list_distinct(string_split({left} || {right}, '')))"
    source_chars = f"array_to_string({distinct_chars}, '')"
    ascii_chars = "array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '')"
    translated = (
        f"translate({text}, {source_chars}, {ascii_chars})" for text in (left, right)
    )
    return f"""(CASE WHEN strlen({left} || {right}) = length({left} || {right})
        THEN levenshtein({left}, {right}) ELSE levenshtein({", ".join(translated)}) END)::INT"""


COUNTY_FIPS_REPAIR = select(
    """SELECT ID, County AS county, suggested_fips, matched_county, distance, support
    FROM uncoded LEFT JOIN (FROM compared WHERE distance <= 2) USING (ID)
    QUALIFY row_number() OVER (
        PARTITION BY ID ORDER BY distance, support DESC, suggested_fips, matched_county) = 1""",
    uncoded=f"FROM ({COUNTY_LOOKUP_LOAD}) WHERE County != '' AND NOT {_VALID_FIPS}",
    compared=f"""SELECT ID, known.FIPS AS suggested_fips, known.County AS matched_county, support,
        {_edit_distance_sql("uncoded.County", "known.County")} AS distance
        FROM uncoded JOIN ({_FIPS_MAPPINGS}) known USING (State_ID)""",
)

PROGRAMS_CLEAN = f"""
    SELECT row_no, export_month, {_STATE_KEY} AS state_key, {verbatim("name")} AS name,
        {verbatim("code")} AS code, {clean("summary")} AS summary,
        {clean("websiteurl")} AS websiteurl, {clean("administrator")} AS administrator,
        {clean("fundingsource")} AS fundingsource, coalesce({number(clean("budget"))}, 0) AS budget
    FROM programs"""

_CODED_PROGRAMS = f"""FROM ({PROGRAMS_CLEAN}) WHERE code != 'Not Specified'
    QUALIFY row_number() OVER (PARTITION BY export_month, code ORDER BY row_no) = 1"""

CURRENT_PROGRAMS = f"""FROM ({_CODED_PROGRAMS})
    WHERE export_month = (SELECT max(export_month) FROM programs)"""

_EXPORTS = """SELECT export_month, lag(export_month) OVER (ORDER BY export_month) AS export_before,
    lead(export_month) OVER (ORDER BY export_month) AS export_after
    FROM (SELECT DISTINCT export_month FROM programs)"""

BUDGET_TEXT_AMOUNTS = select(
    r"""SELECT row_no, form, amount, form = 'money' AND amount != 0 AS zeroed FROM (
        SELECT row_no,
            CASE WHEN text = '' THEN 'blank' WHEN plain IS NOT NULL THEN 'plain'
                WHEN regexp_full_match(text,
                    '\$?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?( (thousand|million|billion))?', 'i')
                THEN 'money' ELSE 'other' END AS form,
            CASE form WHEN 'plain' THEN plain WHEN 'money' THEN
                (TRY_CAST(regexp_replace(text, '[^0-9.]', '', 'g') AS DECIMAL(28, 8))
                * CASE lower(split_part(text, ' ', 2)) WHEN 'thousand' THEN 1000
                    WHEN 'million' THEN 1000000 WHEN 'billion' THEN 1000000000 ELSE 1 END)::DOUBLE
            END AS amount
        FROM budgets)""",
    budgets=f"SELECT row_no, {clean('budget')} AS text, {number('text')} AS plain FROM programs",
)

STATE_BUDGET_ROLLUP = select(
    """SELECT totals.*, before.budget_total AS previous_total
    FROM totals JOIN exports USING (export_month)
    LEFT JOIN totals before
        ON before.export_month = export_before AND before.scope = totals.scope""",
    exports=_EXPORTS,
    counted=f"""FROM ({PROGRAMS_CLEAN}) WHERE code = 'Not Specified'
        UNION ALL FROM ({_CODED_PROGRAMS})""",
    totals="""SELECT export_month, scope, count(*) AS programs,
        count(*) FILTER (budget > 0) AS funded, sum(budget) AS budget_total,
        max(budget) AS budget_max
        FROM (SELECT *, unnest([state_key::VARCHAR, 'ALL']) AS scope FROM counted) GROUP BY ALL""",
)

COUNTY_PROGRAM_CATALOG = select(
    """SELECT FIPS AS fips, code, County AS county, State_ID AS state_id, name, budget,
        row_number() OVER (PARTITION BY FIPS ORDER BY budget DESC, code) AS budget_rank
    FROM counties JOIN offered ON state_key = State_ID WHERE state_key != -1""",
    counties=f"""FROM ({COUNTY_LOOKUP_LOAD}) WHERE {_VALID_FIPS}
        QUALIFY row_number() OVER (PARTITION BY FIPS ORDER BY ID) = 1""",
    offered=CURRENT_PROGRAMS,
)

PROGRAM_EXPORT_MERGE = select(
    f"""SELECT coalesce(new.export_month, old.export_after) AS export_month,
        coalesce(new.code, old.code) AS code,
        CASE WHEN old.code IS NULL THEN 'insert' WHEN new.code IS NULL THEN 'delete'
            ELSE 'update' END AS action,
        {_changed_columns_sql(TRACKED_COLUMNS)} AS changed_columns,
        old.budget AS old_budget, new.budget AS new_budget
    FROM old FULL JOIN new ON old.code = new.code AND old.export_after = new.export_month
    WHERE action != 'update' OR changed_columns != ''""",
    new=_CODED_PROGRAMS,
    old=f"FROM new JOIN ({_EXPORTS}) USING (export_month) WHERE export_after IS NOT NULL",
)

PROGRAM_HISTORY = select(
    """SELECT code, (row_number() OVER (PARTITION BY code ORDER BY export_month))::INT AS version,
        export_month AS valid_from, valid_to, state_key, name, budget
    FROM changes JOIN coded USING (code, export_month)""",
    coded=_CODED_PROGRAMS,
    changes=f"""SELECT code, export_month,
        lead(export_month) OVER (PARTITION BY code ORDER BY export_month) AS valid_to
        FROM ({PROGRAM_EXPORT_MERGE})""",
)

ADMINISTRATOR_CONTACT_MATCH = select(
    """SELECT state_key, administrator, programs, contact_row_no, organization, distance
    FROM named LEFT JOIN (FROM compared WHERE distance <= 2) USING (state_key, administrator)
    WHERE state_key != -1 AND administrator != ''
    QUALIFY row_number() OVER (
        PARTITION BY state_key, administrator ORDER BY distance, contact_row_no) = 1""",
    named=f"""SELECT {_STATE_KEY} AS state_key, lower({clean("administrator")}) AS administrator,
        count(*) AS programs FROM {_latest_export_sql("programs")} GROUP BY ALL""",
    offices=f"""SELECT {_STATE_KEY} AS state_key, row_no AS contact_row_no,
        lower({clean("organization_name")}) AS organization FROM {_latest_export_sql("contacts")}""",
    compared=f"""SELECT * EXCLUDE programs, {_edit_distance_sql("administrator", "organization")} AS distance
        FROM named JOIN offices USING (state_key) WHERE organization != ''""",
)

CONTACT_IDENTITY_GROUPS = select(
    """SELECT node AS row_no, component AS person_row_no, count(*) OVER person AS records,
        first_value(node) OVER (person ORDER BY export_month DESC, node) AS latest_row_no
    FROM persons JOIN people USING (node) WINDOW person AS (PARTITION BY component)""",
    people=f"""SELECT row_no AS node, export_month, lower({clean("email")}) AS email,
        lower({clean("last_name")}) AS last_name, {phone(clean("phone"))} AS phone FROM contacts""",
    links="""SELECT x.node AS a, y.node AS b FROM people x JOIN people y USING (email)
            WHERE contains(email, '@')
        UNION SELECT x.node, y.node FROM people x JOIN people y USING (last_name, phone)
            WHERE last_name != ''""",
    persons=components("people", "links"),
)
