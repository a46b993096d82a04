"""Shared DuckDB SQL fragments. Each warehouse table is expected as a view of the same name."""

from listpulse.operators.families import FAMILIES

SOURCE_ROWS = {
    "domain": "(FROM counted_row WHERE source_table = 'domain')",
    "mailinglist": "mailinglist",
    "member": "membership",
    "user": "(FROM counted_row WHERE source_table = 'user')",
    "_request": "moderation_request",
    "bounceevent": "bounceevent",
    "ban": "(FROM list_rule WHERE source_table = 'ban')",
    "headermatch": "(FROM list_rule WHERE source_table = 'headermatch')",
    "contentfilter": "(FROM list_rule WHERE source_table = 'contentfilter')",
    "acceptablealias": "(FROM list_rule WHERE source_table = 'acceptablealias')",
    "address": "address",
    "pended": "pended",
    "message": "(FROM counted_row WHERE source_table = 'message')",
    "workflowstate": "workflowstate",
}

AS_OF = "TIMESTAMP '2024-01-16 00:00:00'"

METRIC_POSITION = f"coalesce(list_position({list(FAMILIES)}, metric), 24)"

ROLE_NAME = """CASE role WHEN 1 THEN 'member' WHEN 2 THEN 'owner' WHEN 3 THEN 'moderator' WHEN 4 THEN 'nonmember'
    ELSE coalesce(CAST(role AS VARCHAR), 'None') END"""

REQUEST_TYPE_NAME = """CASE request_type WHEN 1 THEN 'held_message' WHEN 2 THEN 'subscription'
    WHEN 3 THEN 'unsubscription' ELSE coalesce(CAST(request_type AS VARCHAR), 'None') END"""

IS_PLAUSIBLE_EMAIL = r"regexp_matches(email, '(?s)@.+\.')"

_ASCII_LOWERCASE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

RECIPIENT_DOMAIN = f"translate(coalesce(regexp_extract(email, '@([^@]*)$', 1), ''), {_ASCII_LOWERCASE_ARGS})"

SAMPLE_LINE = r"""'mlist_' || metric || CASE WHEN series = '' THEN '' ELSE '{' || series || '}' END || ' '
    || regexp_replace(CAST(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 6)) AS VARCHAR), '\.?0+$', '')"""

SUBSCRIBERS_CTE = f"""
held AS (
    SELECT m.list_id, a.email, a.verified_on
    FROM membership m JOIN address a ON a.id = m.address_id
    WHERE m.role = 1 AND a.verified_on IS NOT NULL AND {IS_PLAUSIBLE_EMAIL}),
subscriptions AS (SELECT DISTINCT list_id, email FROM held WHERE list_id IS NOT NULL)"""

# DuckDB accepts trailing commas, which standard JSON doesn't.
NO_TRAILING_COMMA = r"""NOT regexp_matches(regexp_replace({0}, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}}]')"""

FILTERS_CTE = f"""
settings AS (
    SELECT setting_name, setting_json,
           CASE WHEN json_valid(setting_json) AND {NO_TRAILING_COMMA.format("setting_json")}
                THEN setting_json END AS document
    FROM filter_setting),
setting_members AS (
    SELECT setting_name, key AS filter,
           type = 'ARRAY' AND len(list_filter(json_type(value, '$[*]'), lambda t: t <> 'VARCHAR')) = 0 AS valid,
           json_extract_string(value, '$[*]') AS excluded
    FROM (FROM settings WHERE json_type(document) = 'OBJECT'), json_each(document)
    QUALIFY row_number() OVER (PARTITION BY setting_name, key ORDER BY id DESC) = 1),
filters AS (
    SELECT setting_name, filter, excluded FROM setting_members
    QUALIFY bool_and(valid) OVER (PARTITION BY setting_name)),
active_filters AS (SELECT filter, excluded FROM filters WHERE setting_name = 'active')"""

PASSES_FILTER = "(len(excluded) = 0 OR (list_id IS NOT NULL AND NOT list_contains(excluded, list_id)))"

DEDUPLICATED_SAMPLES_CTE = """
samples AS (
    SELECT site, snapshot_ts, metric, series, value FROM scrape_sample
    QUALIFY row_number() OVER (
        PARTITION BY site, snapshot_ts, metric, series ORDER BY received_at DESC, value DESC) = 1)"""

SUCCESSFUL_SCRAPES_CTE = """
good AS (
    SELECT site, snapshot_ts, row_number() OVER (PARTITION BY site ORDER BY snapshot_ts) AS ordinal,
           count(*) OVER (PARTITION BY site) AS scrapes,
           lead(snapshot_ts) OVER (PARTITION BY site ORDER BY snapshot_ts) AS next_ts
    FROM samples WHERE metric = 'exporter_up' AND series = '' AND value = 1),
good_samples AS (FROM samples JOIN good USING (site, snapshot_ts)),
points AS (
    SELECT site, metric, series, snapshot_ts, ordinal, scrapes, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT site, metric, series FROM good_samples)
    JOIN good USING (site)
    LEFT JOIN samples USING (site, snapshot_ts, metric, series))"""

HISTORY_CTE = f"{DEDUPLICATED_SAMPLES_CTE}, {SUCCESSFUL_SCRAPES_CTE}"


def folded(expr: str) -> str:
    """Return a SQL expression that trims spaces from ``expr`` and lowercases its ASCII letters."""
    return f"translate(trim({expr}, ' '), {_ASCII_LOWERCASE_ARGS})"


def series_sql(**labels: str) -> str:
    """Return a SQL expression for a series' sorted, escaped label string, given one expression per label."""
    label_pairs = [
        rf"""'{name}="' || replace(replace(replace(coalesce(CAST({value} AS VARCHAR), 'None'),
            '\', '\\'), '"', '\"'), chr(10), '\n') || '"'"""
        for name, value in sorted(labels.items())
    ]
    return " || ',' || ".join(label_pairs)
