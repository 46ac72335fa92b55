"""Expected results for the queries in `steps`, in DuckDB SQL."""

from crossfoot.queries.context_sql import (
    LATEST_VALID_ROWS,
    COMMENT_JSON,
    DAILY_COUNTS,
    ISSUES,
    LEDGER,
    MERGED_TARGET,
    MESSAGE_RULES,
    NEW_ENTRIES,
    NUMBERED_SOURCE,
    RECEIPTS,
    ROUTED,
    RUN_TIME,
    TICKET_JSON,
    TODAY,
)

_OUTCOMES = f"""
WITH {DAILY_COUNTS}
SELECT rule_id, failure_message, if(bad_rows > 1, 'failed', 'passed') AS outcome, bad_rows,
       CASE WHEN bad_rows > 1 THEN failure_details END AS failure_details
FROM daily_counts"""
_OPEN_TODAY = f"status = 'Unresolved' AND cycle_date = {TODAY}"
_HAS_TEXTS = "failure_message <> '' AND failure_details <> ''"

TABLE_SCAN = """
SELECT 'actor' AS table_name, count(*) AS row_count, min(actor_id) AS lowest_key,
       max(actor_id) AS highest_key
FROM actor
UNION ALL SELECT 'sub_actor', count(*), min(actor_id), max(actor_id) FROM sub_actor
UNION ALL
SELECT 'reconciliation_failures', count(*), min(id), max(id) FROM reconciliation_failures"""

LEDGER_CREATE = f"""
SELECT row_number() OVER (
           ORDER BY cycle_date NULLS FIRST, failure_message NULLS FIRST, failure_details NULLS FIRST
       ) AS id,
       failure_message, failure_details, cycle_date, 'Unresolved' AS status,
       {RUN_TIME} AS created_at, NULL::VARCHAR AS ticket
FROM reconciliation_failures"""

TARGET_CREATE = f"WITH {LATEST_VALID_ROWS} SELECT * FROM chosen"

CONSTRAINT_CHECK = """
WITH counts AS (
    SELECT count(*) - count(id) AS key_null,
           count(id) - count(DISTINCT id) AS key_repeated,
           count(*) FILTER (id > 2147483647) AS key_too_large,
           count(*) FILTER (length(failure_message) > 255) AS failure_message_length,
           count(*) FILTER (strlen(failure_details) > 65535) AS failure_details_length,
           count(*) FILTER (length(status) > 50) AS status_length,
           count(*) FILTER (length(ticket) > 50) AS ticket_length
    FROM reconciliation_failures
)
SELECT *, bad_rows = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME constraint_name VALUE bad_rows)"""

TARGET_BACKFILL = f"WITH {NUMBERED_SOURCE} SELECT * FROM appended"

SURROGATE_KEYS = """
SELECT *, row_number() OVER (
    ORDER BY production_id NULLS FIRST, line_no NULLS FIRST, actor_id NULLS FIRST,
             work_date NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST, note NULLS FIRST,
             posted_at NULLS FIRST) AS line_id
FROM fee_line"""

TOUCH_LAST_UPDATE = f"""
WITH {MERGED_TARGET}
SELECT actor_id, if(action = 'inserted', 'insert', 'update') AS action, last_update
FROM merged WHERE merged.action <> 'unchanged'"""

CYCLE_RESET = f"""
SELECT * FROM reconciliation_failures WHERE cycle_date IS NULL OR cycle_date <> {TODAY}"""

COMPLETENESS_CHECK = f"{_OUTCOMES} WHERE rule_id = 1"

VALUE_CHECK = f"{_OUTCOMES} WHERE rule_id = 2"

FAILURE_RECORD = f"""
WITH {DAILY_COUNTS} SELECT failure_message, failure_details, cycle_date FROM ({NEW_ENTRIES})"""

LEDGER_APPEND = f"""
WITH {DAILY_COUNTS} SELECT * FROM reconciliation_failures UNION ALL {NEW_ENTRIES}"""

CLEARED_FAILURES = f"""
SELECT id, failure_message, failure_details
FROM reconciliation_failures
ANTI JOIN (FROM reconciliation_failures WHERE cycle_date = {TODAY})
    USING (failure_message, failure_details)
WHERE cycle_date = {TODAY} - 1"""

MARK_RESOLVED = f"""
WITH cleared AS ({CLEARED_FAILURES})
SELECT * REPLACE (if(id IN (SELECT id FROM cleared), 'Resolved', status) AS status)
FROM reconciliation_failures"""

OPEN_FAILURES = f"""
SELECT * EXCLUDE (status, created_at, ticket) FROM reconciliation_failures WHERE {_OPEN_TODAY}"""

ACTIONABLE_FAILURES = f"{OPEN_FAILURES} AND {_HAS_TEXTS}"

TICKET_SUMMARY = f"WITH {LEDGER} SELECT id, summary FROM ledger"

EXISTING_TICKET = f"""
WITH {LEDGER}, {ISSUES} SELECT id, issue_key FROM ledger LEFT JOIN first_listed USING (summary)"""

TICKET_ROUTING = f"""
WITH {ROUTED}
SELECT id, route, CASE WHEN route NOT LIKE 'skip%' THEN rule_ordinal END AS rule_ordinal,
       CASE WHEN route = 'link' THEN issue_key END AS issue_key
FROM routed"""

TICKET_WRITEBACK = f"""
WITH {ROUTED}, links AS (SELECT id, issue_key FROM routed WHERE {_OPEN_TODAY} AND route = 'link')
SELECT stored.* REPLACE (coalesce(issue_key, ticket) AS ticket)
FROM reconciliation_failures stored LEFT JOIN links USING (id)"""

TICKET_PAYLOAD = f"""
WITH {LEDGER}
SELECT id, {TICKET_JSON} AS payload FROM ledger WHERE {_OPEN_TODAY} AND {_HAS_TEXTS}"""

COMMENT_PAYLOAD = f"""
WITH {MESSAGE_RULES} SELECT failure_message, {COMMENT_JSON} AS payload FROM message_rules"""

TICKET_RECEIPTS = f"""
WITH {RECEIPTS}
SELECT DISTINCT receipt_id, summary, issue_key,
       CASE WHEN status_code IS NULL THEN 'no_answer' WHEN status_code <> 201 THEN 'refused'
            WHEN json_valid(body) IS NOT TRUE THEN 'unreadable_body'
            WHEN issue_key IS NULL THEN 'no_key' END AS reason
FROM create_receipts LEFT JOIN good_receipts USING (receipt_id, summary)"""
