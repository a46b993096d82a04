"""DuckDB reference SQL for :mod:`listpulse.plans.gauges`."""

from listpulse.plans.shared_sql import (
    AS_OF,
    FILTERS_CTE,
    PASSES_FILTER,
    REQUEST_TYPE_NAME,
    ROLE_NAME,
    SUBSCRIBERS_CTE,
    series_sql,
)

DOMAINS_TOTAL = (
    "SELECT count(*) FILTER (source_table = 'domain') AS value FROM counted_row"
)

LISTS_TOTAL = "SELECT coalesce(mail_host, 'None') AS domain, count(*) AS value FROM mailinglist GROUP BY ALL"

MEMBERS_TOTAL = f"""
SELECT coalesce(list_id, 'None') AS list_id, {ROLE_NAME} AS role, count(*) AS value FROM membership GROUP BY ALL
"""

USERS_TOTAL = "SELECT count(*) FILTER (source_table = 'user') AS value FROM counted_row"

PENDING_REQUESTS_TOTAL = f"""
SELECT coalesce(list_id, 'None') AS list_id, {REQUEST_TYPE_NAME} AS type, count(*) AS value
FROM moderation_request JOIN mailinglist ON mailinglist.id = mailing_list_id
GROUP BY ALL
"""

BOUNCING_MEMBERS_TOTAL = """
SELECT coalesce(list_id, 'None') AS list_id, count(*) AS value
FROM membership WHERE role = 1 AND bounce_score > 0
GROUP BY ALL
"""

BOUNCE_EVENTS_TOTAL = """
SELECT coalesce(list_id, 'None') AS list_id, CAST(processed IS TRUE AS VARCHAR) AS processed, count(*) AS value
FROM bounceevent GROUP BY ALL
"""

BANS_TOTAL = """
SELECT if(list_id IS NULL, 'site', 'list') AS scope, count(*) AS value
FROM list_rule WHERE source_table = 'ban' GROUP BY ALL
"""

HEADER_MATCHES_TOTAL = """
SELECT coalesce(header, 'None') AS header, count(*) AS value
FROM list_rule WHERE source_table = 'headermatch' GROUP BY ALL
"""

CONTENT_FILTERS_TOTAL = (
    "SELECT count(*) FILTER (source_table = 'contentfilter') AS value FROM list_rule"
)

ACCEPTABLE_ALIASES_TOTAL = (
    "SELECT count(*) FILTER (source_table = 'acceptablealias') AS value FROM list_rule"
)

LISTS_EMERGENCY_TOTAL = "SELECT count(*) FILTER (emergency) AS value FROM mailinglist"

ADDRESSES_TOTAL = "SELECT count(*) AS value FROM address"

ADDRESSES_VERIFIED_TOTAL = "SELECT count(verified_on) AS value FROM address"

PENDING_TOKENS_TOTAL = (
    f"SELECT count(*) FILTER (expiration_date > {AS_OF}) AS value FROM pended"
)

PENDING_TOKENS_EXPIRED_TOTAL = (
    f"SELECT count(*) FILTER (expiration_date <= {AS_OF}) AS value FROM pended"
)

MESSAGES_TOTAL = (
    "SELECT count(*) FILTER (source_table = 'message') AS value FROM counted_row"
)

WORKFLOW_STATES_TOTAL = "SELECT coalesce(step, 'None') AS step, count(*) AS value FROM workflowstate GROUP BY ALL"

LIST_LAST_POST_TIMESTAMP = """
SELECT coalesce(list_id, 'None') AS list_id, coalesce(epoch_us(last_post_at) / 1e6, 0) AS value FROM mailinglist
"""

LIST_CREATED_TIMESTAMP = """
SELECT coalesce(list_id, 'None') AS list_id, coalesce(epoch_us(created_at) / 1e6, 0) AS value FROM mailinglist
"""

FILTERED_MEMBERS_TOTAL = f"""
WITH {FILTERS_CTE}, {SUBSCRIBERS_CTE}
SELECT filter, count(DISTINCT email) AS value FROM active_filters LEFT JOIN held ON {PASSES_FILTER} GROUP BY ALL
"""

GAUGE_SAMPLES = f"""
SELECT metric, series, CAST(count(*) AS DOUBLE) AS value
FROM (
    SELECT 'members_by_score' AS metric,
           {series_sql(role=ROLE_NAME, list_id="list_id", bounce_score="bounce_score")} AS series
    FROM membership
    UNION ALL
    SELECT 'rules_by_header', {series_sql(source_table="source_table", header="header")} FROM list_rule)
GROUP BY ALL
UNION ALL
SELECT 'bounces_total', '', count(*) FROM bounceevent
"""

MULTI_GAUGE_SAMPLES = f"""
SELECT 'list_last_post_timestamp' AS metric, {series_sql(list_id="list_id")} AS series, value
FROM ({LIST_LAST_POST_TIMESTAMP})
UNION ALL
SELECT 'list_created_timestamp', {series_sql(list_id="list_id")}, value FROM ({LIST_CREATED_TIMESTAMP})
"""
