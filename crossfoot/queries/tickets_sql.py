"""DuckDB reference SQL for the results of the `tickets` queries."""

from crossfoot.queries.context_sql import (
    COMMENT_JSON,
    ISSUES,
    LEDGER,
    MESSAGE_RULES,
    RECEIPTS,
    ROUTED,
    TICKET_JSON,
    TODAY,
)

_LAST_ATTEMPT = """
    count(DISTINCT receipt_id) AS attempts,
    last(status_code ORDER BY receipt_id) AS last_status_code,
    last(received_at ORDER BY receipt_id) AS last_attempt_at,
    CASE WHEN last_status_code < 500 AND last_status_code <> 429 THEN 'needs_attention'
         ELSE 'retry' END AS action"""

RULE_LOOKUP = f"""
WITH {MESSAGE_RULES}
SELECT failure_message, rule_ordinal AS ordinal, rule_text,
       coalesce(matching_rules, 0) AS matching_rules, count(*) AS failures
FROM reconciliation_failures LEFT JOIN message_rules USING (failure_message)
WHERE failure_message <> '' GROUP BY ALL"""

ISSUE_SNAPSHOT = f"WITH {ISSUES} SELECT * FROM entries"

TRIAGE_OPEN_FAILURES = f"""
WITH {ROUTED}
SELECT id, summary, route, CASE WHEN route NOT LIKE 'skip%' THEN rule_ordinal END AS rule_ordinal,
       CASE WHEN route = 'link' THEN issue_key ELSE ticket END AS ticket,
       route = 'create' AND id = min(id) OVER (PARTITION BY summary, route) AS sends_request
FROM routed WHERE cycle_date = {TODAY}"""

TICKET_OUTBOX = f"""
WITH {ROUTED}
SELECT summary, id AS failure_id, rule_text, {TICKET_JSON} AS payload
FROM routed WHERE cycle_date = {TODAY} AND route = 'create'
QUALIFY id = min(id) OVER (PARTITION BY summary)"""

COMMENT_OUTBOX = f"""
WITH {LEDGER}, {RECEIPTS}, {MESSAGE_RULES},
created AS (SELECT issue_key, arg_min(summary, receipt_id) AS summary FROM good_receipts GROUP BY 1)
SELECT DISTINCT issue_key, {COMMENT_JSON} AS payload
FROM created JOIN ledger USING (summary) JOIN message_rules USING (failure_message)
WHERE issue_key NOT IN (SELECT issue_key FROM comment_receipts WHERE status_code = 201)"""

APPLY_TICKET_RECEIPTS = f"""
WITH {LEDGER}, {RECEIPTS}
SELECT id, ticket AS old_ticket, issue_key AS ticket, receipt_id
FROM ledger JOIN first_receipts USING (summary)
WHERE status = 'Unresolved' AND failure_message <> '' AND failure_details <> ''
  AND ledger.ticket IS DISTINCT FROM issue_key"""

RESUME_STOPPED_TRIAGE = f"""
WITH {ROUTED}, {RECEIPTS},
recovered AS (
    SELECT id, summary, ticket AS stored,
           coalesce(routed.issue_key, first_receipts.issue_key) AS found,
           id = min(id) OVER (PARTITION BY summary) AS is_first
    FROM routed LEFT JOIN first_receipts USING (summary)
    WHERE cycle_date = {TODAY} AND route IN ('link', 'create')
)
SELECT id, found AS ticket, found IS NOT NULL AND found IS DISTINCT FROM stored AS store_key,
       is_first AND found IS NULL
           AND summary NOT IN (SELECT summary FROM create_receipts WHERE status_code = 201)
           AS send_create,
       is_first AND EXISTS (FROM good_receipts WHERE issue_key = found)
           AND NOT EXISTS (FROM comment_receipts WHERE issue_key = found AND status_code = 201)
           AS send_comment
FROM recovered"""

SYNC_TICKET_STATUS = f"""
WITH {ISSUES}
SELECT id, cycle_date, ticket, page_no
FROM reconciliation_failures JOIN last_listed ON issue_key = ticket
WHERE status = 'Unresolved' AND issue_status = 'Done'"""

TICKETS_TO_CLOSE = f"""
WITH {LEDGER}, {ISSUES}
SELECT issue_key, summary,
       CASE WHEN count(id) = 0 THEN 'no_failure' ELSE 'all_resolved' END AS reason,
       count(id) AS failures
FROM last_listed LEFT JOIN ledger USING (summary)
WHERE issue_status IS DISTINCT FROM 'Done'
  AND regexp_matches(summary, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} - ')
GROUP BY issue_key, summary HAVING count(id) = count(*) FILTER (status = 'Resolved')"""

DUPLICATE_TICKETS = f"""
WITH {LEDGER}, {ISSUES}
SELECT DISTINCT listed.summary, listed.issue_key, kept.issue_key AS keep_key,
       (SELECT count(*) FROM ledger
        WHERE ledger.summary = listed.summary AND ticket = listed.issue_key) AS linked_failures
FROM listed JOIN first_listed kept ON kept.summary = listed.summary
WHERE listed.issue_key <> kept.issue_key AND listed.summary IN (SELECT summary FROM ledger)"""

TICKET_LINK_AUDIT = f"""
WITH {LEDGER}, {ISSUES},
judged AS (
    SELECT id, ticket,
        CASE WHEN ticket <> '' THEN
                 CASE WHEN issue.issue_key IS NULL THEN 'unknown_key'
                      WHEN (issue.summary = ledger.summary) IS NOT TRUE THEN 'wrong_summary' END
             WHEN status = 'Unresolved' THEN
                 CASE WHEN ledger.summary IN (SELECT summary FROM last_listed) THEN 'not_linked'
                      ELSE 'no_ticket' END
        END AS finding
    FROM ledger LEFT JOIN last_listed issue ON issue.issue_key = ticket
)
SELECT * FROM judged WHERE finding IS NOT NULL"""

CREATE_RETRY_QUEUE = f"""
WITH {ISSUES}
SELECT summary, {_LAST_ATTEMPT}
FROM create_receipts ANTI JOIN listed USING (summary)
GROUP BY summary HAVING count(*) FILTER (status_code = 201) = 0"""

COMMENT_RETRY_QUEUE = f"""
SELECT issue_key, {_LAST_ATTEMPT}
FROM comment_receipts GROUP BY issue_key HAVING count(*) FILTER (status_code = 201) = 0"""

TICKET_DELIVERY_FUNNEL = f"""
WITH {LEDGER}, {RECEIPTS}
SELECT cycle_date, count(*) AS summaries,
       count(*) FILTER (summary IN (SELECT summary FROM create_receipts)) AS requested,
       count(issue_key) AS created,
       count(*) FILTER (
           issue_key IN (SELECT issue_key FROM comment_receipts WHERE status_code = 201)
       ) AS commented
FROM (SELECT DISTINCT cycle_date, summary FROM ledger WHERE summary IS NOT NULL)
LEFT JOIN first_receipts USING (summary) GROUP BY cycle_date"""

RESEND_FAILED_CREATES = f"""
WITH {ROUTED},
retries AS (
    SELECT summary, {_LAST_ATTEMPT} FROM create_receipts
    GROUP BY summary HAVING count(*) FILTER (status_code = 201) = 0
)
SELECT summary, id AS failure_id, attempts + 1 AS attempt,
       'Failure Details: ' || failure_details || chr(10) || chr(10) || 'Failure Message: '
           || failure_message AS description,
       {TICKET_JSON} AS payload
FROM routed JOIN retries USING (summary) WHERE route = 'create' AND action = 'retry'
QUALIFY id = min(id) OVER (PARTITION BY summary)"""
