"""DuckDB reference SQL for :mod:`listpulse.plans.alerts`, evaluated on a dense grid of series and scrapes."""

from listpulse.plans.shared_sql import HISTORY_CTE

# Requires the "samples" and "points" relations.
FIRINGS_CTE = """
trends AS (
    SELECT *, lag(value, 1) OVER w AS a, lag(value, 2) OVER w AS b, lag(value, 3) OVER w AS c
    FROM points WINDOW w AS (PARTITION BY site, metric, series ORDER BY snapshot_ts)),
judged AS (
    SELECT site, snapshot_ts,
           CASE WHEN metric = 'exporter_up' AND value = 0 THEN 'collection_down'
                WHEN metric = 'lists_emergency_total' AND value > 0 THEN 'list_emergency' END AS alert,
           series, value
    FROM samples
    UNION ALL
    SELECT site, snapshot_ts,
           CASE WHEN metric = 'bouncing_members_total'
                     AND 3 * value >= 2 * (a + b + c) AND 3 * value >= a + b + c + 6 THEN 'bounce_spike'
                WHEN (value > a AND a > b) IS NOT TRUE THEN NULL
                WHEN metric = 'pending_requests_total'
                     AND suffix(series, 'type="held_message"') THEN 'held_queue_growing'
                WHEN metric = 'pending_tokens_expired_total' THEN 'expired_tokens_growing'
                WHEN metric = 'workflow_states_total' THEN 'workflows_growing' END,
           series, value
    FROM trends),
firings AS (FROM judged WHERE alert IS NOT NULL)"""

ALERT_REPORT = f"WITH {HISTORY_CTE}, {FIRINGS_CTE} SELECT * FROM firings"

ALERT_COLLECTION_DOWN = f"{ALERT_REPORT} WHERE alert = 'collection_down'"
ALERT_LIST_EMERGENCY = f"{ALERT_REPORT} WHERE alert = 'list_emergency'"
ALERT_HELD_QUEUE_GROWING = f"{ALERT_REPORT} WHERE alert = 'held_queue_growing'"
ALERT_BOUNCE_SPIKE = f"{ALERT_REPORT} WHERE alert = 'bounce_spike'"
ALERT_EXPIRED_TOKENS_GROWING = f"{ALERT_REPORT} WHERE alert = 'expired_tokens_growing'"
ALERT_WORKFLOWS_GROWING = f"{ALERT_REPORT} WHERE alert = 'workflows_growing'"

ALERT_EPISODES = f"""
WITH {HISTORY_CTE}, {FIRINGS_CTE},
every_scrape AS (
    SELECT site, snapshot_ts, row_number() OVER (PARTITION BY site ORDER BY snapshot_ts) AS ordinal,
           count(*) OVER (PARTITION BY site) AS scrapes
    FROM (SELECT DISTINCT site, snapshot_ts FROM samples)),
placed AS (
    FROM firings JOIN every_scrape USING (site, snapshot_ts) WHERE alert IN ('collection_down', 'list_emergency')
    UNION ALL BY NAME
    FROM firings JOIN good USING (site, snapshot_ts) WHERE alert NOT IN ('collection_down', 'list_emergency')),
runs AS (SELECT *, ordinal - row_number() OVER (PARTITION BY site, alert, series ORDER BY ordinal) AS run FROM placed)
SELECT site, alert, series, min(snapshot_ts) AS started_at, max(snapshot_ts) AS ended_at,
       count(*) AS firings, max(value) AS peak_value, max(ordinal) = max(scrapes) AS ongoing
FROM runs GROUP BY site, alert, series, run
"""
