"""DuckDB reference queries that give the exact results of :mod:`listpulse.plans.operations`."""

from listpulse.plans.shared_sql import (
    AS_OF,
    FILTERS_CTE,
    IS_PLAUSIBLE_EMAIL,
    RECIPIENT_DOMAIN,
    ROLE_NAME,
    folded,
)

LIST_HEALTH_REPORT = """
SELECT id, list_id, emergency IS TRUE AS emergency, last_post_at,
       (SELECT count(*) FROM membership m WHERE m.list_id = l.list_id AND role = 1) AS members,
       (SELECT count(*) FROM membership m WHERE m.list_id = l.list_id AND role IN (2, 3)) AS staff,
       (SELECT count(*) FROM membership m WHERE m.list_id = l.list_id AND role = 1 AND bounce_score > 0) AS bouncing,
       (SELECT count(*) FILTER (bounce_score > 0) / nullif(count(*), 0) FROM membership m
        WHERE m.list_id = l.list_id AND role = 1) AS bounce_share,
       (SELECT count(*) FROM moderation_request WHERE mailing_list_id = l.id AND request_type = 1) AS held_messages,
       (SELECT count(*) FROM moderation_request
        WHERE mailing_list_id = l.id AND request_type IS DISTINCT FROM 1) AS other_requests,
       (SELECT count(*) FROM bounceevent b
        WHERE b.list_id = l.list_id AND processed IS NOT TRUE) AS unprocessed_bounces,
       (SELECT count(*) FROM list_rule r WHERE r.list_id = l.list_id AND source_table = 'ban') AS bans
FROM mailinglist l
"""

UNMODERATED_QUEUES = f"""
SELECT id, list_id, held_messages, staff FROM ({LIST_HEALTH_REPORT}) l
WHERE held_messages > 0 AND NOT EXISTS (
    FROM membership m JOIN address a ON a.id = m.address_id
    WHERE m.list_id = l.list_id AND role IN (2, 3) AND verified_on IS NOT NULL AND coalesce(bounce_score, 0) <= 0)
"""

DORMANT_LISTS = f"""
WITH activity AS (
    SELECT id, list_id, coalesce(epoch_us(last_post_at), 0) = 0 AS never_posted,
           (epoch_us({AS_OF}) - epoch_us(if(never_posted, created_at, last_post_at))) // 86400000000 AS idle_days
    FROM mailinglist)
SELECT *, (SELECT count(*) FROM membership m WHERE m.list_id = l.list_id AND role = 1) AS members
FROM activity l WHERE idle_days IS NULL OR idle_days >= 365
"""

TOP_BOUNCING_LISTS = """
WITH shares AS (
    SELECT list_id, count(*) AS members, count(*) FILTER (bounce_score > 0) AS bouncing,
           bouncing / members AS bounce_share
    FROM membership WHERE role = 1 GROUP BY list_id HAVING members >= 20 AND bouncing > 0)
SELECT domain,
       CAST(row_number() OVER (PARTITION BY domain ORDER BY bounce_share DESC, members DESC, list_id) AS INT) AS rank,
       shares.*
FROM (SELECT DISTINCT coalesce(mail_host, 'None') AS domain, list_id FROM mailinglist) JOIN shares USING (list_id)
QUALIFY rank <= 3
"""

DOMAIN_ROLLUP = f"""
WITH scoped AS (
    SELECT 'domain' AS level, coalesce(mail_host, 'None') AS domain, id, list_id FROM mailinglist
    UNION ALL SELECT 'all', '', id, list_id FROM mailinglist
    UNION ALL SELECT 'all', '', NULL, NULL)
SELECT level, domain, count(DISTINCT s.id) AS lists, count(DISTINCT m.id) AS members,
       count(DISTINCT m.id) FILTER (bounce_score > 0) AS bouncing,
       count(DISTINCT email) FILTER (verified_on IS NOT NULL AND {IS_PLAUSIBLE_EMAIL}) AS subscribers
FROM scoped s
LEFT JOIN membership m ON m.list_id = s.list_id AND role = 1
LEFT JOIN address a ON a.id = m.address_id
GROUP BY ALL
"""

REPEATED_MEMBERSHIPS = f"""
SELECT list_id, {ROLE_NAME} AS role, count(DISTINCT address_id) AS addresses, count(*) AS surplus
FROM (FROM membership WHERE list_id IS NOT NULL AND address_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY list_id, role, address_id) > 1)
GROUP BY ALL
"""

FILTER_EXCLUSION_AUDIT = f"""
WITH {FILTERS_CTE},
looked_up AS (
    SELECT *, (SELECT count(*) FROM membership m WHERE m.list_id = e.list_id AND role = 1) AS members,
           EXISTS (FROM mailinglist l WHERE l.list_id = e.list_id) AS known,
           (SELECT min(l.list_id) FROM mailinglist l WHERE {folded("l.list_id")} = {folded("e.list_id")}) AS closest
    FROM (SELECT DISTINCT setting_name, filter, unnest(excluded) AS list_id FROM filters) e)
SELECT setting_name, filter, list_id,
       CASE WHEN members > 0 THEN 'effective' WHEN known THEN 'empty_list'
            WHEN closest IS NOT NULL THEN 'misspelled' ELSE 'unknown_list' END AS finding,
       members, CASE WHEN finding = 'misspelled' THEN closest END AS suggestion
FROM looked_up
"""

BOUNCES_BY_RECIPIENT_DOMAIN = f"""
SELECT *, bounces / sum(bounces) OVER (PARTITION BY bounce_date) AS day_share
FROM (SELECT CAST(bounced_at AS DATE) AS bounce_date, {RECIPIENT_DOMAIN} AS recipient_domain, count(*) AS bounces,
             count(*) FILTER (processed IS NOT TRUE) AS unprocessed, count(DISTINCT email) AS recipients,
             count(DISTINCT list_id) AS lists
      FROM bounceevent WHERE bounced_at IS NOT NULL GROUP BY ALL)
"""

STUCK_WORKFLOWS = f"""
SELECT step,
       CASE WHEN matches = 0 THEN 'missing' WHEN expiry IS NULL THEN 'no_expiry'
            WHEN expiry <= {AS_OF} THEN 'expired' ELSE 'pending' END AS token_state,
       count(*) AS workflows, min(expiry) AS oldest_expiry
FROM (SELECT w.id, coalesce(step, 'None') AS step, count(p.id) AS matches, max(expiration_date) AS expiry
      FROM workflowstate w LEFT JOIN pended p USING (token) GROUP BY ALL)
GROUP BY ALL
"""

TOKEN_EXPIRY_TIMELINE = """
SELECT as_of, newly_expired,
       (SELECT count(*) FROM pended WHERE expiration_date <= as_of) AS expired,
       (SELECT count(*) FROM pended WHERE expiration_date > as_of) AS pending
FROM (SELECT CAST(expiration_date - INTERVAL 1 MICROSECOND AS DATE) + INTERVAL 1 DAY AS as_of,
             count(*) AS newly_expired
      FROM pended WHERE expiration_date IS NOT NULL GROUP BY ALL)
"""


def _foreign_key_audit_sql(table: str, column: str, parent_keys_sql: str) -> str:
    return f"""
        SELECT '{table}.{column}' AS child_column, count(*) AS total_rows, count(*) - count(v) AS null_rows,
               count(v) FILTER (n IS NULL) AS dangling_rows, count(*) FILTER (n = 1) AS matched_rows,
               count(*) FILTER (n > 1) AS ambiguous_rows, count(DISTINCT v) FILTER (n IS NULL) AS dangling_values
        FROM (SELECT {column} AS v FROM {table})
        LEFT JOIN (SELECT v, count(*) AS n FROM ({parent_keys_sql}) AS parent(v) GROUP BY v) USING (v)
    """


ORPHAN_REFERENCE_AUDIT = " UNION ALL ".join(
    [
        _foreign_key_audit_sql(
            "membership", "list_id", "SELECT list_id FROM mailinglist"
        ),
        _foreign_key_audit_sql(
            "bounceevent", "list_id", "SELECT list_id FROM mailinglist"
        ),
        _foreign_key_audit_sql(
            "list_rule", "list_id", "SELECT list_id FROM mailinglist"
        ),
        _foreign_key_audit_sql("membership", "address_id", "SELECT id FROM address"),
        _foreign_key_audit_sql(
            "moderation_request", "mailing_list_id", "SELECT id FROM mailinglist"
        ),
        _foreign_key_audit_sql("workflowstate", "token", "SELECT token FROM pended"),
        _foreign_key_audit_sql(
            "address",
            "user_id",
            "SELECT id FROM counted_row WHERE source_table = 'user'",
        ),
    ]
)
