"""Shared DuckDB SQL fragments used to build the queries' expected results."""

TODAY = "DATE '2024-01-09'"
RUN_TIME = "TIMESTAMPTZ '2024-01-09 06:00:00+00'"
FIRST_REPLAYED_DAY = "DATE '2023-12-11'"

NAME_LENGTHS_VALID = "length(first_name) <= 45 AND length(last_name) <= 45"
NAMES_DIFFER = "(s.first_name <> t.first_name OR s.last_name <> t.last_name)"
REPORTED_COUNT = (
    "TRY_CAST(regexp_extract(failure_details, '^([0-9]{1,12}) ', 1) AS BIGINT)"
)

# The fragments below are CTEs, or depend on the CTE named in their comment.
LEDGER = """
ledger AS (
    SELECT *, CAST(cycle_date AS VARCHAR) || ' - ' || failure_message AS summary
    FROM reconciliation_failures
)"""

DAILY_COUNTS = f"""
daily_counts AS (
    SELECT 1::BIGINT AS rule_id,
           'Mismatch in reconciliation - Source vs Target' AS failure_message,
           count(*) AS bad_rows,
           count(*) || ' Actor(s) missing in sub_actor table' AS failure_details
    FROM actor ANTI JOIN sub_actor USING (actor_id)
    UNION ALL
    SELECT 2, 'Mismatch in reconciliation - Data Validation between source and target', count(*),
           count(*) || ' Actor(s) with mismatched details between actor and sub_actor tables'
    FROM actor s LEFT JOIN sub_actor t ON s.actor_id = t.actor_id
    WHERE t.actor_id IS NULL OR {NAMES_DIFFER}
)"""

# Requires DAILY_COUNTS.
NEW_ENTRIES = f"""
SELECT (SELECT coalesce(max(id), 0) FROM reconciliation_failures)
           + row_number() OVER (ORDER BY rule_id) AS id,
       failure_message, failure_details, {TODAY} AS cycle_date, 'Unresolved' AS status,
       {RUN_TIME} AS created_at, NULL::VARCHAR AS ticket
FROM daily_counts WHERE bad_rows > 1"""

ISSUES = """
page_lists AS (
    SELECT page_no, json_extract(CASE WHEN json_valid(body) THEN body END, '$.issues[*]') AS items
    FROM search_responses WHERE status_code = 200
), entries AS (
    SELECT page_no, (place - 1)::INTEGER AS list_position, item ->> '$.key' AS issue_key,
           item ->> '$.fields.summary' AS summary, item ->> '$.fields.status.name' AS issue_status
    FROM (SELECT page_no, unnest(items) AS item, generate_subscripts(items, 1) AS place
          FROM page_lists)
), listed AS (
    SELECT * FROM entries WHERE issue_key <> ''
), first_listed AS (
    SELECT summary, issue_key FROM listed
    QUALIFY row_number() OVER (PARTITION BY summary ORDER BY page_no, list_position) = 1
), last_listed AS (
    SELECT * FROM listed
    QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY page_no DESC, list_position DESC) = 1
)"""

RECEIPTS = """
good_receipts AS (
    SELECT receipt_id, summary,
           (CASE WHEN json_valid(body) THEN body END ->> '$.key') AS issue_key
    FROM create_receipts WHERE status_code = 201 AND issue_key <> ''
      AND json_type(CASE WHEN json_valid(body) THEN body END, '$.key') = 'VARCHAR'
), first_receipts AS (
    SELECT * FROM good_receipts
    QUALIFY row_number() OVER (PARTITION BY summary ORDER BY receipt_id) = 1
)"""

MESSAGE_RULES = """
message_rules AS (
    SELECT failure_message, min(ordinal) AS rule_ordinal, arg_min(rule_text, ordinal) AS rule_text,
           count(*) AS matching_rules
    FROM (SELECT DISTINCT failure_message FROM reconciliation_failures WHERE failure_message <> '')
    JOIN rule_catalog ON contains(rule_text, failure_message)
    GROUP BY failure_message
)"""

ROUTED = f"""{LEDGER}, {ISSUES}, {MESSAGE_RULES},
routed AS (
    SELECT ledger.*, rule_ordinal, rule_text, issue_key,
           CASE WHEN coalesce(failure_message, '') = '' OR coalesce(failure_details, '') = ''
                    THEN 'skip_empty'
                WHEN rule_ordinal IS NULL THEN 'skip_no_rule'
                WHEN issue_key IS NOT NULL THEN 'link'
                ELSE 'create' END AS route
    FROM ledger
    LEFT JOIN message_rules USING (failure_message)
    LEFT JOIN first_listed USING (summary)
    WHERE status = 'Unresolved' AND cycle_date IS NOT NULL
)"""

LATEST_VALID_ROWS = f"""
chosen AS (
    SELECT actor_id, first_name, last_name, coalesce(last_update, {RUN_TIME}) AS last_update
    FROM actor WHERE actor_id >= 0 AND {NAME_LENGTHS_VALID}
    QUALIFY row_number() OVER (
        PARTITION BY actor_id
        ORDER BY actor.last_update DESC NULLS LAST, first_name DESC, last_name DESC) = 1
)"""

NUMBERED_SOURCE = f"""
numbered AS (
    SELECT row_number() OVER (ORDER BY old_id NULLS LAST, first_name, last_name, last_update) AS n,
           first_name, last_name, last_update
    FROM (SELECT actor_id AS old_id, first_name, last_name,
                 coalesce(last_update, {RUN_TIME}) AS last_update
          FROM actor WHERE {NAME_LENGTHS_VALID})
), appended AS (
    SELECT n + (SELECT coalesce(max(actor_id), 0) FROM sub_actor) AS actor_id, * EXCLUDE (n)
    FROM numbered
)"""

LATEST_VALID_CHANGES = f"""
deciding AS (
    SELECT * FROM actor_changes WHERE op = 'delete' OR ({NAME_LENGTHS_VALID})
    QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY change_id DESC) = 1
)"""

MERGED_TARGET = f"""{LATEST_VALID_CHANGES},
merged AS (
    SELECT s.actor_id, s.first_name, s.last_name,
           CASE WHEN s.last_update IS NOT NULL THEN s.last_update
                WHEN t.actor_id IS NULL OR {NAMES_DIFFER} THEN {RUN_TIME}
                ELSE t.last_update END AS last_update,
           CASE WHEN t.actor_id IS NULL THEN 'inserted'
                WHEN {NAMES_DIFFER} OR s.last_update <> t.last_update THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM deciding s LEFT JOIN sub_actor t ON s.actor_id = t.actor_id WHERE op <> 'delete'
    UNION ALL
    SELECT *, 'unchanged' FROM sub_actor ANTI JOIN deciding USING (actor_id)
)"""

REPLAYED_KEYS = f"""
runs AS (
    SELECT {FIRST_REPLAYED_DAY} + n::INTEGER AS cycle_date,
           {RUN_TIME} - to_hours(24 * (29 - n)) AS run_time
    FROM range(30) days(n)
), source_then AS (
    SELECT * FROM runs JOIN actor_changes ON changed_at <= run_time
    QUALIFY row_number() OVER (PARTITION BY cycle_date, actor_id ORDER BY change_id DESC) = 1
), target_then AS (
    SELECT * FROM runs JOIN actor_changes ON applied_at <= run_time
    QUALIFY row_number() OVER (PARTITION BY cycle_date, actor_id ORDER BY change_id DESC) = 1
), bad_then AS (
    SELECT s.cycle_date, s.actor_id, t.actor_id IS NULL AS is_missing
    FROM source_then s
    LEFT JOIN target_then t
        ON s.cycle_date = t.cycle_date AND s.actor_id = t.actor_id AND t.op <> 'delete'
    WHERE s.op <> 'delete' AND (t.actor_id IS NULL OR {NAMES_DIFFER})
)"""

# Column expressions. TICKET_JSON requires `summary`, `failure_message` and `failure_details`;
# COMMENT_JSON requires `rule_text`.
TICKET_JSON = """to_json({'fields': {
    'project': {'key': 'KAN'},
    'summary': summary,
    'description': {'type': 'doc', 'version': 1, 'content': [{'type': 'paragraph', 'content': [{
        'type': 'text',
        'text': 'Failure Details: ' || failure_details || chr(10) || chr(10)
                || 'Failure Message: ' || failure_message}]}]},
    'issuetype': {'name': 'Feature'}}})::VARCHAR"""

COMMENT_JSON = """to_json({'body': {'type': 'doc', 'version': 1, 'content': [
    {'type': 'paragraph', 'content': [{'type': 'text', 'text': line}]}
    FOR line IN ['SQL Query check:', '```', rule_text, '```']]}})::VARCHAR"""
