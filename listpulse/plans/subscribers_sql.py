"""Brute-force DuckDB reference queries that give the exact results of :mod:`listpulse.plans.subscribers`."""

from listpulse.plans.shared_sql import (
    FILTERS_CTE,
    PASSES_FILTER,
    IS_PLAUSIBLE_EMAIL,
    SUBSCRIBERS_CTE,
    folded,
)

FILTER_SETTING_CHECK = rf"""
WITH {FILTERS_CTE},
judged AS (
    SELECT setting_name, count(filter) AS names, coalesce(sum(len(list_distinct(excluded))), 0) AS pairs,
           CASE WHEN setting_json IS NULL OR regexp_full_match(setting_json, '\s*') THEN 'no_filters'
                WHEN document IS NULL THEN 'bad_json'
                WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
                WHEN count(filter) = 0 THEN 'no_filters'
                WHEN bool_and(valid) THEN 'ok' ELSE 'bad_filter' END AS status
    FROM settings LEFT JOIN setting_members USING (setting_name)
    GROUP BY setting_name, setting_json, document)
SELECT setting_name, status, CASE WHEN status IN ('ok', 'no_filters') THEN names END AS filters,
       CASE WHEN status IN ('ok', 'no_filters') THEN CAST(pairs AS BIGINT) END AS exclusions
FROM judged
"""

FILTERED_MEMBERS_BY_SETTING = f"""
WITH {FILTERS_CTE}, {SUBSCRIBERS_CTE},
passing AS (FROM filters JOIN (SELECT DISTINCT list_id FROM held) ON {PASSES_FILTER})
SELECT setting_name, filter, count(DISTINCT email) AS value
FROM filters
LEFT JOIN (SELECT setting_name, filter, email
           FROM passing JOIN held ON held.list_id IS NOT DISTINCT FROM passing.list_id)
    USING (setting_name, filter)
GROUP BY ALL
"""

SUBSCRIBER_FUNNEL = f"""
WITH {FILTERS_CTE}
SELECT filter,
       CASE WHEN role IS DISTINCT FROM 1 THEN 'other_role' WHEN a.id IS NULL THEN 'no_address'
            WHEN verified_on IS NULL THEN 'unverified' WHEN {IS_PLAUSIBLE_EMAIL} IS NOT TRUE THEN 'bad_email'
            WHEN {PASSES_FILTER} THEN 'counted' ELSE 'excluded' END AS outcome,
       count(*) AS memberships, count(DISTINCT email) AS emails
FROM membership m LEFT JOIN address a ON a.id = m.address_id, active_filters
GROUP BY ALL
"""

SUBSCRIBER_ROSTER_EXPORT = f"""
WITH {FILTERS_CTE}, {SUBSCRIBERS_CTE}
SELECT filter, email, count(*) AS memberships, count(DISTINCT list_id) AS lists, min(verified_on) AS first_verified_on
FROM active_filters JOIN held ON {PASSES_FILTER} GROUP BY ALL
"""

ADDRESS_SPELLING_VARIANTS = f"""
SELECT {folded("email")} AS folded_email, count(DISTINCT email) AS spellings, count(*) AS addresses,
       min(id) AS first_address_id
FROM address
WHERE verified_on IS NOT NULL AND {IS_PLAUSIBLE_EMAIL} AND id IN (SELECT address_id FROM membership WHERE role = 1)
GROUP BY ALL HAVING spellings > 1
"""

SUBSCRIBER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE
ties AS (
    SELECT id, 'user ' || user_id AS tie FROM address WHERE user_id IS NOT NULL
    UNION ALL SELECT id, 'email ' || {folded("email")} FROM address WHERE {IS_PLAUSIBLE_EMAIL}),
spokes AS (SELECT id, min(id) OVER (PARTITION BY tie) AS centre FROM ties),
links(a, b) AS (FROM spokes UNION SELECT centre, id FROM spokes),
reaches(id, origin) AS (
    SELECT id, id FROM address
    UNION SELECT b, origin FROM reaches JOIN links ON a = id WHERE origin < b),
people AS (SELECT id, min(origin) AS person_id FROM reaches GROUP BY id)
SELECT id AS address_id, person_id, count(*) OVER person AS addresses,
       bool_or((verified_on IS NOT NULL AND {IS_PLAUSIBLE_EMAIL}
                AND id IN (SELECT address_id FROM membership WHERE role = 1)) IS TRUE) OVER person AS subscribed
FROM address JOIN people USING (id)
WINDOW person AS (PARTITION BY person_id)
"""

LIST_EXCLUSIVE_SUBSCRIBERS = f"""
WITH {SUBSCRIBERS_CTE}
SELECT list_id, count(*) AS subscribers, count(*) FILTER (lists = 1) AS exclusive,
       (SELECT count(DISTINCT email) FROM subscriptions) - count(*) FILTER (lists = 1) AS total_without
FROM (SELECT *, count(*) OVER (PARTITION BY email) AS lists FROM subscriptions) GROUP BY list_id
"""

_OVERLAPS_CTE = f"""{SUBSCRIBERS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY list_id) AS size FROM subscriptions),
pairs AS (
    SELECT a.list_id AS list_a, b.list_id AS list_b, count(*) AS shared, a.size AS subscribers_a,
           b.size AS subscribers_b, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.email = b.email AND a.list_id < b.list_id
    GROUP BY a.list_id, b.list_id, a.size, b.size)"""

ALL_OVERLAPS = f"WITH {_OVERLAPS_CTE} SELECT * FROM pairs"

LIST_AUDIENCE_OVERLAP = f"{ALL_OVERLAPS} WHERE shared >= 10"

LIST_AUDIENCE_COMPONENTS = f"""
WITH RECURSIVE {_OVERLAPS_CTE},
links(a, b) AS (
    SELECT list_a, list_b FROM pairs WHERE jaccard >= 0.5 UNION SELECT list_b, list_a FROM pairs WHERE jaccard >= 0.5),
reaches(list_id, origin) AS (
    SELECT DISTINCT list_id, list_id FROM subscriptions
    UNION SELECT b, origin FROM reaches JOIN links ON a = list_id WHERE origin < b)
SELECT list_id, min(origin) AS family, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reaches GROUP BY list_id
"""

_GREEDY_STEPS = ", ".join(
    f"""pick_{step} AS MATERIALIZED (
            SELECT {step} AS pick, list_id, count(*) AS added FROM left_{step - 1}
            GROUP BY list_id ORDER BY added DESC, list_id LIMIT 1),
        left_{step} AS MATERIALIZED (
            FROM left_{step - 1}
            WHERE email NOT IN (SELECT email FROM subscriptions JOIN pick_{step} USING (list_id)))"""
    for step in range(1, 11)
)

GREEDY_LIST_COVER = f"""
WITH {SUBSCRIBERS_CTE}, left_0 AS (FROM subscriptions), {_GREEDY_STEPS}
SELECT *, CAST(sum(added) OVER (ORDER BY pick) AS BIGINT) AS reached
FROM ({" UNION ALL ".join(f"FROM pick_{step}" for step in range(1, 11))})
"""
