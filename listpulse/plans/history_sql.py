"""DuckDB reference queries that give the exact results of :mod:`listpulse.plans.history`."""

from listpulse.plans.shared_sql import HISTORY_CTE, METRIC_POSITION, SAMPLE_LINE

EXPOSITION_LINES = f"""
WITH {HISTORY_CTE}
SELECT site, snapshot_ts, {METRIC_POSITION} AS position, metric, 'sample' AS kind, series, {SAMPLE_LINE} AS line FROM samples
UNION ALL
SELECT DISTINCT site, snapshot_ts, {METRIC_POSITION}, metric, 'type', '', '# TYPE mlist_' || metric || ' gauge' FROM samples
"""

HISTORY_DOWNSAMPLE = f"""
WITH {HISTORY_CTE}
SELECT site, metric, series, time_bucket(INTERVAL 15 MINUTES, snapshot_ts) AS bucket_start, count(*) AS points,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       arg_max(value, snapshot_ts) AS last_value
FROM good_samples GROUP BY ALL
"""

HISTORY_CHANGE_INTERVALS = f"""
WITH {HISTORY_CTE},
runs AS (
    SELECT *, ordinal - row_number() OVER (PARTITION BY site, metric, series, value ORDER BY ordinal) AS run
    FROM good_samples)
SELECT site, metric, series, min(snapshot_ts) AS valid_from, arg_max_null(next_ts, ordinal) AS valid_to,
       value, count(*) AS points
FROM runs GROUP BY site, metric, series, value, run
"""

SNAPSHOT_DIFF = f"""
WITH {HISTORY_CTE},
compared AS (FROM good_samples WHERE scrapes > 1 AND metric <> 'scrape_duration_seconds')
SELECT site, metric, series,
       CASE WHEN a.value IS NULL THEN 'appeared' WHEN b.value IS NULL THEN 'vanished' ELSE 'changed' END AS change,
       a.value AS old_value, b.value AS new_value, coalesce(b.value, 0) - coalesce(a.value, 0) AS delta
FROM (FROM compared WHERE ordinal = 1) a
FULL JOIN (FROM compared WHERE ordinal = scrapes) b USING (site, metric, series)
WHERE a.value IS DISTINCT FROM b.value
"""

SCRAPE_AVAILABILITY = f"""
WITH {HISTORY_CTE},
health AS (
    SELECT site, max(value) FILTER (metric = 'exporter_up' AND series = '') AS up,
           max(value) FILTER (metric = 'scrape_duration_seconds' AND series = '') AS took
    FROM samples GROUP BY site, snapshot_ts)
SELECT site, count(*) AS scrapes, count(*) FILTER (up = 1) AS succeeded, count(*) FILTER (up = 0) AS failed,
       count(*) FILTER (up IS NULL OR up NOT IN (0, 1)) AS no_status,
       count(*) FILTER (up = 1) / count(*) AS availability, count(*) FILTER (took > 30) AS over_timeout,
       list_sort(list(took))[(count(took) * 50 + 99) // 100] AS p50_seconds,
       list_sort(list(took))[(count(took) * 95 + 99) // 100] AS p95_seconds
FROM health GROUP BY site
"""

FAILED_SCRAPE_PROGRESS = f"""
WITH {HISTORY_CTE}
SELECT site, snapshot_ts, count(metric) AS samples, count(DISTINCT metric) AS families,
       coalesce(max(place), 0) AS last_position, arg_max(metric, place) AS last_family
FROM (SELECT site, snapshot_ts FROM samples WHERE metric = 'exporter_up' AND series = '' AND value = 0)
LEFT JOIN (SELECT *, {METRIC_POSITION} AS place FROM samples WHERE place <= 21) USING (site, snapshot_ts)
GROUP BY site, snapshot_ts
"""

SAMPLE_DELIVERY_REPORT = """
WITH delivered AS (
    SELECT site, count(*) AS times, count(DISTINCT value) AS versions,
           min(epoch_us(received_at) - epoch_us(snapshot_ts)) / 1e6 AS first_delay,
           max(epoch_us(received_at) - epoch_us(snapshot_ts)) / 1e6 AS last_delay
    FROM scrape_sample GROUP BY site, snapshot_ts, metric, series)
SELECT site, CAST(sum(times) AS BIGINT) AS deliveries, count(*) AS samples, count(*) FILTER (times > 1) AS repeated,
       count(*) FILTER (versions > 1) AS disputed, count(*) FILTER (first_delay > 90) AS late,
       max(last_delay) AS max_delay_seconds
FROM delivered GROUP BY site
"""

SERIES_CARDINALITY = f"""
WITH {HISTORY_CTE},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY site, metric, snapshot_ts) AS in_scrape,
           count(*) OVER (PARTITION BY site, metric, series) AS of_series
    FROM good_samples)
SELECT site, metric, count(*) AS samples, count(DISTINCT series) AS distinct_series, max(in_scrape) AS peak_series,
       count(*) FILTER (next_ts IS NULL) AS latest_series,
       count(DISTINCT series) FILTER (of_series = scrapes) AS steady_series
FROM sized GROUP BY site, metric
"""

BOUNCE_RATIO_HISTORY = rf"""
WITH {HISTORY_CTE},
members AS (
    SELECT site, snapshot_ts, value, series[10:-16] AS escaped FROM good_samples
    WHERE metric = 'members_total' AND regexp_full_match(series, 'list_id="([^"\\\n]|\\["\\n])*",role="member"'))
SELECT m.site, m.snapshot_ts,
       array_to_string([replace(replace(part, '\n', chr(10)), '\"', '"') FOR part IN string_split(escaped, '\\')], '\')
           AS list_id,
       m.value AS members, coalesce(b.value, 0) AS bouncing, coalesce(b.value, 0) / nullif(m.value, 0) AS ratio
FROM members m
LEFT JOIN samples b ON b.site = m.site AND b.snapshot_ts = m.snapshot_ts
    AND b.metric = 'bouncing_members_total' AND b.series = 'list_id="' || escaped || '"'
"""

FLEET_TOTALS = f"""
WITH {HISTORY_CTE},
representatives AS (
    SELECT site, date_trunc('minute', snapshot_ts) + to_minutes(step) AS minute_ts, max(snapshot_ts) AS snapshot_ts
    FROM good, range(6) AS steps(step)
    WHERE snapshot_ts <= minute_ts AND minute_ts < snapshot_ts + INTERVAL 5 MINUTES
    GROUP BY ALL)
SELECT minute_ts, metric, count(DISTINCT site) AS sites, sum(value) AS total
FROM representatives JOIN samples USING (site, snapshot_ts)
WHERE suffix(metric, '_total') GROUP BY ALL
"""

BACKLOG_TREND_FORECAST = f"""
WITH {HISTORY_CTE},
timed AS (
    SELECT *, (epoch_us(snapshot_ts) - max(epoch_us(snapshot_ts)) OVER (PARTITION BY site)) / 3.6e9 - 1 AS x
    FROM points
    WHERE scrapes >= 10
      AND metric IN ('pending_requests_total', 'pending_tokens_expired_total', 'workflow_states_total'))
SELECT site, metric, series, count(*) AS points, regr_slope(value, x) AS slope_per_hour,
       greatest(regr_intercept(value, x), 0) AS forecast
FROM timed GROUP BY ALL
"""

GAUGE_OUTLIER_SCORES = f"""
WITH {HISTORY_CTE},
training AS (
    SELECT *, median(value) OVER (PARTITION BY site, metric, series) AS baseline FROM points
    WHERE snapshot_ts < TIMESTAMP '2024-01-15' AND metric IN (
        'bouncing_members_total', 'pending_requests_total', 'pending_tokens_expired_total', 'workflow_states_total')),
usual AS (
    SELECT site, metric, series, baseline, greatest(median(abs(value - baseline)), 1) AS spread
    FROM training GROUP BY ALL HAVING count(*) >= 10)
SELECT site, metric, series, snapshot_ts, value, baseline, spread, (value - baseline) / spread AS score
FROM points JOIN usual USING (site, metric, series)
WHERE snapshot_ts >= TIMESTAMP '2024-01-15' AND score >= 5
"""
