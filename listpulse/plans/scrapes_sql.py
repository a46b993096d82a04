"""DuckDB reference queries for :mod:`listpulse.plans.scrapes`."""

from listpulse.operators.families import FAMILIES
from listpulse.plans.shared_sql import (
    FILTERS_CTE,
    PASSES_FILTER,
    IS_PLAUSIBLE_EMAIL,
    METRIC_POSITION,
    REQUEST_TYPE_NAME,
    ROLE_NAME,
    SAMPLE_LINE,
    SOURCE_ROWS,
    series_sql,
)

_LIST_SERIES = series_sql(list_id="list_id")

# Computes the gauges for each database snapshot. Requires copies(as_of), active_filters, and one
# of_<table> relation per source table, with an as_of column identifying the snapshot.
SNAPSHOT_GAUGES_CTE = f"""
labelled(as_of, metric, series) AS (
    SELECT as_of, 'lists_total', {series_sql(domain="mail_host")} FROM of_mailinglist
    UNION ALL SELECT as_of, 'members_total', {series_sql(list_id="list_id", role=ROLE_NAME)} FROM of_member
    UNION ALL SELECT l.as_of, 'pending_requests_total', {series_sql(list_id="list_id", type=REQUEST_TYPE_NAME)}
        FROM of__request r JOIN of_mailinglist l ON l.as_of = r.as_of AND l.id = r.mailing_list_id
    UNION ALL SELECT as_of, 'bouncing_members_total', {_LIST_SERIES} FROM of_member WHERE role = 1 AND bounce_score > 0
    UNION ALL SELECT as_of, 'bounce_events_total', {series_sql(list_id="list_id", processed="processed IS TRUE")}
        FROM of_bounceevent
    UNION ALL SELECT as_of, 'bans_total', {series_sql(scope="if(list_id IS NULL, 'site', 'list')")} FROM of_ban
    UNION ALL SELECT as_of, 'header_matches_total', {series_sql(header="header")} FROM of_headermatch
    UNION ALL SELECT as_of, 'workflow_states_total', {series_sql(step="step")} FROM of_workflowstate),
unlabelled(as_of, metric) AS (
    SELECT as_of, 'domains_total' FROM of_domain
    UNION ALL SELECT as_of, 'users_total' FROM of_user
    UNION ALL SELECT as_of, 'content_filters_total' FROM of_contentfilter
    UNION ALL SELECT as_of, 'acceptable_aliases_total' FROM of_acceptablealias
    UNION ALL SELECT as_of, 'lists_emergency_total' FROM of_mailinglist WHERE emergency
    UNION ALL SELECT as_of, 'addresses_total' FROM of_address
    UNION ALL SELECT as_of, 'addresses_verified_total' FROM of_address WHERE verified_on IS NOT NULL
    UNION ALL SELECT as_of, 'pending_tokens_total' FROM of_pended WHERE expiration_date > as_of
    UNION ALL SELECT as_of, 'pending_tokens_expired_total' FROM of_pended WHERE expiration_date <= as_of
    UNION ALL SELECT as_of, 'messages_total' FROM of_message),
always_present AS (
    SELECT as_of, unnest(['domains_total', 'users_total', 'content_filters_total', 'acceptable_aliases_total',
        'lists_emergency_total', 'addresses_total', 'addresses_verified_total', 'pending_tokens_total',
        'pending_tokens_expired_total', 'messages_total']) AS metric
    FROM copies),
passing AS (
    SELECT m.as_of, filter, email
    FROM of_member m JOIN of_address a ON a.as_of = m.as_of AND a.id = m.address_id
    JOIN active_filters ON {PASSES_FILTER}
    WHERE role = 1 AND verified_on IS NOT NULL AND {IS_PLAUSIBLE_EMAIL}),
gauges(as_of, metric, series, value) AS (
    SELECT as_of, metric, series, CAST(count(*) AS DOUBLE) FROM labelled GROUP BY ALL
    UNION ALL SELECT as_of, metric, '', count(unlabelled.metric)
        FROM always_present LEFT JOIN unlabelled USING (as_of, metric) GROUP BY ALL
    UNION ALL SELECT as_of, 'list_last_post_timestamp', {_LIST_SERIES}, coalesce(epoch_us(last_post_at) / 1e6, 0)
        FROM of_mailinglist
    UNION ALL SELECT as_of, 'list_created_timestamp', {_LIST_SERIES}, coalesce(epoch_us(created_at) / 1e6, 0)
        FROM of_mailinglist
    UNION ALL SELECT as_of, 'filtered_members_total', {series_sql(filter="filter")}, count(DISTINCT email)
        FROM (FROM copies, active_filters) LEFT JOIN passing USING (as_of, filter) GROUP BY ALL)"""


def snapshot_sql(as_of: str) -> str:
    """Return the SQL query for one scrape of the warehouse at ``as_of``."""
    as_of_expr = f"TIMESTAMP '{as_of}' AS as_of"
    source_ctes = ", ".join(
        f"of_{name} AS (SELECT {as_of_expr}, * FROM {relation})"
        for name, relation in SOURCE_ROWS.items()
    )
    return f"""
        WITH {FILTERS_CTE}, copies AS (SELECT {as_of_expr}), {source_ctes}, {SNAPSHOT_GAUGES_CTE}
        SELECT metric, series, value FROM gauges UNION ALL SELECT 'exporter_up', '', 1
    """


def exposition_sql(as_of: str) -> str:
    """Return the SQL query for the TYPE and sample lines of the scrape at ``as_of``."""
    return f"""
        WITH scraped AS ({snapshot_sql(as_of)})
        SELECT {METRIC_POSITION} AS position, 'sample' AS kind, series, {SAMPLE_LINE} AS line FROM scraped
        UNION ALL
        SELECT {METRIC_POSITION}, 'type', '', '# TYPE mlist_' || metric || ' gauge'
        FROM (SELECT unnest({list(FAMILIES)}) AS metric)
        WHERE {METRIC_POSITION} <= 20 OR metric IN (SELECT metric FROM scraped)
    """


SNAPSHOT = snapshot_sql("2024-01-16 00:00:00")

SCRAPE_EXPORT_TEXT = exposition_sql("2024-01-16 00:00:00")
