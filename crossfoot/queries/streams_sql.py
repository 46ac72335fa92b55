"""DuckDB reference SQL for the results of the `streams` queries after all input is processed."""

from crossfoot.queries.context_sql import (
    LATEST_VALID_CHANGES,
    ISSUES,
    LEDGER,
    NAMES_DIFFER,
    ROUTED,
)

STREAM_APPLY_CHANGES = f"""
WITH {LATEST_VALID_CHANGES}
SELECT actor_id, first_name, last_name, coalesce(last_update, changed_at) AS last_update, change_id
FROM deciding WHERE op <> 'delete'
UNION ALL
SELECT *, NULL FROM sub_actor ANTI JOIN deciding USING (actor_id)"""

STREAM_CHECK_CHANGES = f"""
SELECT s.actor_id, change_id,
       CASE WHEN op = 'delete' THEN if(t.actor_id IS NULL, 'in_sync', 'not_deleted')
            WHEN t.actor_id IS NULL THEN 'missing'
            WHEN {NAMES_DIFFER} THEN 'differs' ELSE 'in_sync' END AS verdict
FROM actor_changes s LEFT JOIN sub_actor t ON s.actor_id = t.actor_id
QUALIFY row_number() OVER (PARTITION BY s.actor_id ORDER BY change_id DESC) = 1"""

STREAM_LAG_WINDOWS = """
WITH lags AS (
    SELECT DISTINCT change_id, to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
           CASE WHEN applied_at < changed_at THEN 0
                ELSE (epoch_us(applied_at) - epoch_us(changed_at)) // 1000000 END AS seconds
    FROM actor_changes
)
SELECT hour_start, count(*) AS changes, count(*) - count(seconds) AS unapplied,
       count(*) FILTER (seconds > 300) AS slow, max(seconds) AS max_lag_seconds,
       unapplied + slow > 1 AND 10 * (unapplied + slow) > changes AS alert
FROM lags GROUP BY hour_start"""

STREAM_MATCH_FEE_LINES = """
WITH source AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM fee_line
    WHERE production_id IS NOT NULL AND line_no IS NOT NULL AND posted_at IS NOT NULL
)
SELECT s.production_id, s.line_no, s.posted_at,
       CASE WHEN count(t.posted_at) = 0 THEN 'unmatched'
            WHEN bool_or(s.amount IS NOT DISTINCT FROM t.amount
                         AND s.currency IS NOT DISTINCT FROM t.currency) THEN 'matched'
            ELSE 'differs' END AS outcome,
       (epoch_us(min(t.posted_at)) - epoch_us(s.posted_at)) // 1000000 AS delay_seconds
FROM source s LEFT JOIN sub_fee_line t
    ON s.production_id = t.production_id AND s.line_no = t.line_no
    AND t.posted_at BETWEEN s.posted_at - to_minutes(5) AND s.posted_at + to_hours(24)
GROUP BY row_no, s.production_id, s.line_no, s.posted_at"""

# The request uses the lowest ID if all rows arrive in one batch; otherwise the first to arrive.
STREAM_TICKET_REQUESTS = f"""
WITH {ROUTED}
SELECT summary, cycle_date, rule_ordinal, min(id) AS failure_id
FROM routed WHERE route = 'create' GROUP BY ALL"""

STREAM_TICKET_DEADLINE = f"""
WITH {LEDGER},
failed AS (
    SELECT summary, min(created_at) AS failed_at FROM ledger
    WHERE summary IS NOT NULL AND created_at IS NOT NULL GROUP BY summary
), ticketed AS (
    SELECT summary, min(received_at) AS ticketed_at FROM create_receipts
    WHERE status_code = 201 GROUP BY summary
)
SELECT *, CASE WHEN ticketed_at <= failed_at + to_hours(1) THEN 'on_time'
               WHEN ticketed_at IS NULL THEN 'never' ELSE 'late' END AS outcome
FROM failed LEFT JOIN ticketed USING (summary)"""

STREAM_FAILURE_REGISTER = """
SELECT failure_message, failure_details, min(cycle_date) AS first_seen,
       max(cycle_date) AS last_seen, count(DISTINCT cycle_date) AS days_seen,
       last_seen = max(max(cycle_date)) OVER () AS still_failing
FROM reconciliation_failures
WHERE failure_message IS NOT NULL AND failure_details IS NOT NULL AND cycle_date IS NOT NULL
GROUP BY failure_message, failure_details"""

STREAM_ISSUE_INDEX = f"""
WITH {ISSUES} SELECT issue_key, summary, issue_status, page_no FROM last_listed"""
