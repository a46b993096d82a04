"""The results of :mod:`listpulse.plans.dumps` in DuckDB SQL."""

from listpulse.plans.alerts_sql import FIRINGS_CTE
from listpulse.plans.scrapes_sql import SNAPSHOT_GAUGES_CTE
from listpulse.plans.shared_sql import (
    FILTERS_CTE,
    SUCCESSFUL_SCRAPES_CTE,
    NO_TRAILING_COMMA,
    METRIC_POSITION,
)
from listpulse.sources.schemas import SOURCE_TABLES

# Per column type: its name in DuckDB, and a pattern for its JSON text.
_TYPE_SPECS = {
    "bigint": ("BIGINT", r"-?\d+"),
    "int": ("INTEGER", r"-?\d+"),
    "boolean": ("BOOLEAN", "true|false"),
    "string": ("VARCHAR", '(?s)".*"'),
    "timestamp_ntz": ("TIMESTAMP", r'"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"'),
}

# The position of the first family that reads each source table.
_TABLE_READ_ORDER = """MAP {'domain': 1, 'mailinglist': 2, 'member': 3, 'user': 4, '_request': 5, 'bounceevent': 7,
    'ban': 8, 'headermatch': 9, 'contentfilter': 10, 'acceptablealias': 11, 'address': 13, 'pended': 15,
    'message': 17, 'workflowstate': 18}"""


def _cast_column_sql(column: str, data_type: str) -> str:
    return f"TRY_CAST(document ->> '{column}' AS {_TYPE_SPECS[data_type][0]})"


def _validation_status_sql(columns: dict[str, str]) -> str:
    fits = " AND ".join(
        f"""(json_type(document, '{column}') = 'NULL' OR ({_cast_column_sql(column, data_type)} IS NOT NULL
            AND regexp_full_match(json_extract(document, '{column}'), '{_TYPE_SPECS[data_type][1]}')))"""
        for column, data_type in columns.items()
    )
    return f"""CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN NOT list_has_all(json_keys(document), {list(columns)}) THEN 'missing_column'
        WHEN {fits} THEN 'valid' ELSE 'wrong_type' END"""


def _table(name: str) -> str:
    columns = ", ".join(
        f"{_cast_column_sql(column, kind)} AS {column}"
        for column, kind in SOURCE_TABLES[name].items()
    )
    rows = f"FROM checked WHERE source_table = '{name}' AND status = 'valid'"
    return f"of_{name} AS (SELECT extract_ts AS as_of, {columns} {rows})"


_STATUS_BY_TABLE = " ".join(
    f"WHEN '{name}' THEN {_validation_status_sql(columns)}"
    for name, columns in SOURCE_TABLES.items()
)

_VALIDATED_LINES_CTE = f"""
distinct_lines AS (
    SELECT extract_ts, source_table, count(*) AS deliveries,
           CASE WHEN json_valid(json_text) AND {NO_TRAILING_COMMA.format("json_text")} THEN json_text END AS document
    FROM dump_line GROUP BY extract_ts, source_table, json_text),
checked AS MATERIALIZED (
    SELECT *, CASE source_table {_STATUS_BY_TABLE} ELSE 'unknown_table' END AS status FROM distinct_lines)"""

DUMP_INGEST = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT extract_ts, source_table, status, count(*) AS lines, CAST(sum(deliveries) AS BIGINT) AS deliveries
FROM checked GROUP BY ALL
"""

SNAPSHOT_BACKFILL = f"""
WITH {FILTERS_CTE}, {_VALIDATED_LINES_CTE}, {", ".join(map(_table, SOURCE_TABLES))},
copies AS (
    SELECT extract_ts AS as_of, min({_TABLE_READ_ORDER}[source_table]) FILTER (status <> 'valid') AS broke_at
    FROM checked GROUP BY ALL),
{SNAPSHOT_GAUGES_CTE}
SELECT as_of AS snapshot_ts, metric, series, value
FROM gauges JOIN copies USING (as_of) WHERE broke_at IS NULL OR {METRIC_POSITION} < broke_at
UNION ALL
SELECT as_of, 'exporter_up', '', CAST(broke_at IS NULL AS DOUBLE) FROM copies
"""

DUMP_TO_ALERTS = f"""
WITH samples AS MATERIALIZED (SELECT '' AS site, * FROM ({SNAPSHOT_BACKFILL})), {SUCCESSFUL_SCRAPES_CTE}, {FIRINGS_CTE}
SELECT snapshot_ts, alert, series, value FROM firings
"""

MEMBERSHIP_CHURN = f"""
WITH {_VALIDATED_LINES_CTE}, {_table("member")},
usable AS (
    SELECT extract_ts, lag(extract_ts) OVER (ORDER BY extract_ts) AS previous_ts
    FROM checked WHERE source_table = 'member' GROUP BY extract_ts HAVING bool_and(status = 'valid')),
members AS (
    SELECT DISTINCT as_of, list_id, address_id FROM of_member
    WHERE role = 1 AND list_id IS NOT NULL AND address_id IS NOT NULL)
SELECT extract_ts, list_id, previous_ts,
       count(*) FILTER (earlier.as_of IS NULL) AS joined,
       count(*) FILTER (later.as_of IS NULL) AS departed,
       count(*) FILTER (earlier.as_of < later.as_of) AS stayed
FROM (FROM usable JOIN members ON as_of = previous_ts) earlier
FULL JOIN (FROM usable JOIN members ON as_of = extract_ts WHERE previous_ts IS NOT NULL) later
    USING (extract_ts, previous_ts, list_id, address_id)
GROUP BY ALL
"""
