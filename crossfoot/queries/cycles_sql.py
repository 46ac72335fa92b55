"""Expected results of the queries in `cycles`, in DuckDB SQL."""

from crossfoot.queries.context_sql import (
    LATEST_VALID_ROWS,
    DAILY_COUNTS,
    ISSUES,
    NEW_ENTRIES,
    NUMBERED_SOURCE,
    RECEIPTS,
    REPLAYED_KEYS,
    RUN_TIME,
    TODAY,
)

DAILY_RECONCILE_AND_TRIAGE = f"""
WITH {DAILY_COUNTS}, {ISSUES}, {RECEIPTS},
today AS (SELECT *, '2024-01-09 - ' || failure_message AS summary FROM ({NEW_ENTRIES})),
routes AS (
    SELECT today.*, first_listed.issue_key AS listed_key, first_receipts.issue_key AS created_key,
           CASE WHEN NOT EXISTS (FROM rule_catalog WHERE contains(rule_text, failure_message))
                    THEN 'skip_no_rule'
                WHEN first_listed.issue_key IS NOT NULL THEN 'link' ELSE 'create' END AS route
    FROM today LEFT JOIN first_listed USING (summary) LEFT JOIN first_receipts USING (summary)
)
SELECT id, failure_message, failure_details, cycle_date, status, route,
       CASE route WHEN 'link' THEN listed_key WHEN 'create' THEN created_key END AS ticket
FROM routes"""

RECONCILE_CYCLE = f"""
WITH {DAILY_COUNTS}, today AS ({NEW_ENTRIES})
SELECT * REPLACE (
    CASE WHEN cycle_date = {TODAY} - 1 AND NOT EXISTS (
             FROM today WHERE today.failure_message = stored.failure_message
                          AND today.failure_details = stored.failure_details)
         THEN 'Resolved' ELSE status END AS status)
FROM reconciliation_failures stored WHERE cycle_date IS DISTINCT FROM {TODAY}
UNION ALL
SELECT * FROM today"""

# Requires DAILY_COUNTS. `check_no` is 1 and 2 for actors, 3 for productions and 4 for currencies.
_SCRIPT_COUNTS = """
lost_fees AS (
    FROM fee_line s WHERE NOT EXISTS (
        FROM sub_fee_line t WHERE t.production_id = s.production_id AND t.line_no = s.line_no)
), script_counts AS (
    SELECT check_no, failure_message, bad_rows || ' row(s)' AS failure_details
    FROM (SELECT rule_id AS check_no, failure_message, bad_rows FROM daily_counts
          UNION ALL
          SELECT 3, 'Fee lines missing', count(production_id) FROM lost_fees GROUP BY production_id
          UNION ALL
          SELECT 4, 'Unposted ' || currency || ' fees', count(currency) FROM lost_fees
          GROUP BY currency)
    WHERE bad_rows > 1
)"""

RUN_USER_SCRIPT = f"""
WITH {DAILY_COUNTS}, {_SCRIPT_COUNTS},
checked AS (
    SELECT id, id AS old_id, * EXCLUDE (id) FROM reconciliation_failures
    WHERE cycle_date IS DISTINCT FROM {TODAY} OR ticket IS NOT NULL
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM reconciliation_failures)
               + row_number() OVER (ORDER BY check_no, failure_details),
           NULL, ['Actors missing', 'Actors differ', failure_message][check_no], failure_details,
           {TODAY}, 'Unresolved', {RUN_TIME}, NULL
    FROM script_counts WHERE check_no < 4
)
SELECT * REPLACE (
    CASE WHEN cycle_date = {TODAY} - 1 AND NOT EXISTS (
             FROM checked today WHERE today.cycle_date = {TODAY}
                 AND today.failure_message = checked.failure_message
                 AND today.failure_details = checked.failure_details)
         THEN 'Resolved' ELSE status END AS status)
FROM checked"""

SCRIPT_TO_TICKETS = f"""
WITH {DAILY_COUNTS}, {_SCRIPT_COUNTS}, {ISSUES}, {RECEIPTS}
SELECT failure_message, failure_details,
       CASE WHEN check_no < 4 THEN check_no + 1 END::INTEGER AS quoted_statement,
       CASE WHEN check_no = 4 THEN 'skip_no_rule'
            WHEN first_listed.issue_key IS NOT NULL THEN 'link' ELSE 'create' END AS route,
       CASE WHEN check_no < 4 THEN coalesce(first_listed.issue_key, first_receipts.issue_key) END
           AS ticket
FROM (SELECT *, '2024-01-09 - ' || failure_message AS summary FROM script_counts)
LEFT JOIN first_listed USING (summary) LEFT JOIN first_receipts USING (summary)"""

RECHECK_REPAIRED_TARGET = f"""
WITH {LATEST_VALID_ROWS}, {NUMBERED_SOURCE},
loaded AS (SELECT n AS actor_id, first_name, last_name FROM numbered),
counts AS (
    SELECT {TODAY} AS cycle_date, 0::BIGINT AS target_rows, *
    FROM (WITH sub_actor AS (FROM chosen LIMIT 0), {DAILY_COUNTS} FROM daily_counts)
    UNION ALL
    SELECT {TODAY} + 1, (SELECT count(*) FROM loaded), *
    FROM (WITH sub_actor AS (FROM loaded), {DAILY_COUNTS} FROM daily_counts)
    UNION ALL
    SELECT {TODAY} + 2, (SELECT count(*) FROM chosen), *
    FROM (WITH sub_actor AS (FROM chosen), {DAILY_COUNTS} FROM daily_counts)
)
SELECT cycle_date, ['missing', 'mismatch'][rule_id] AS check_name, target_rows, bad_rows,
       (bad_rows > 1)::BIGINT AS ticket_requests,
       CASE WHEN bad_rows < 2 THEN NULL
            WHEN bad_rows <> lead(bad_rows) OVER (PARTITION BY rule_id ORDER BY cycle_date)
                THEN 'Resolved'
            ELSE 'Unresolved' END AS status
FROM counts"""

CLEAN_SAME_DAY_RERUN = f"""
SELECT * REPLACE (CASE WHEN cycle_date = {TODAY} - 1 THEN 'Resolved' ELSE status END AS status)
FROM reconciliation_failures WHERE cycle_date IS DISTINCT FROM {TODAY}"""

FAIL_REPAIR_RESOLVE = f"""
WITH {LATEST_VALID_ROWS},
repaired AS (FROM sub_actor UNION ALL FROM chosen ANTI JOIN sub_actor USING (actor_id)),
before_repair AS (WITH {DAILY_COUNTS} FROM daily_counts),
after_repair AS (WITH sub_actor AS (FROM repaired), {DAILY_COUNTS} FROM daily_counts),
recorded AS (
    FROM (SELECT {TODAY} AS cycle_date, * FROM before_repair
          UNION ALL SELECT {TODAY} + 1, * FROM before_repair
          UNION ALL SELECT {TODAY} + 2, * FROM after_repair)
    WHERE bad_rows > 1
)
SELECT cycle_date, failure_message, failure_details,
       CASE WHEN cycle_date = {TODAY} + 2 OR EXISTS (
                FROM recorded later WHERE later.cycle_date = recorded.cycle_date + 1
                    AND later.rule_id = recorded.rule_id AND later.bad_rows = recorded.bad_rows)
            THEN 'Unresolved' ELSE 'Resolved' END AS status
FROM recorded"""

SQL_RULE_CHECKS = """
WITH counts(rule_name, bad_rows) AS (
    SELECT 'orders_without_lines', count(*) FROM orders
    WHERE NOT EXISTS (FROM lineitem WHERE l_orderkey = o_orderkey)
    UNION ALL
    SELECT 'lines_without_order', count(*) FROM lineitem
    WHERE NOT EXISTS (FROM orders WHERE l_orderkey = o_orderkey)
    UNION ALL
    SELECT 'orders_without_customer', count(*) FROM orders
    WHERE NOT EXISTS (FROM customer WHERE c_custkey = o_custkey)
    UNION ALL
    SELECT 'lines_without_part_or_supplier', count(*) FROM lineitem
    WHERE NOT EXISTS (FROM part WHERE p_partkey = l_partkey)
       OR NOT EXISTS (FROM supplier WHERE s_suppkey = l_suppkey)
    UNION ALL
    SELECT 'repeated_line_keys', count(*)
    FROM (FROM lineitem QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber) > 1)
    UNION ALL
    SELECT 'shipped_before_ordered', count(*) FROM lineitem
    WHERE EXISTS (FROM orders WHERE l_orderkey = o_orderkey AND l_shipdate < o_orderdate)
)
SELECT *, bad_rows > 1 AS failed,
       CASE WHEN bad_rows > 1 THEN bad_rows || ' row(s)' END AS failure_details
FROM counts"""

REPLAY_PAST_CYCLES = f"""
WITH {REPLAYED_KEYS},
counts AS (
    SELECT cycle_date, 'missing' AS check_name, count(*) AS bad_rows FROM bad_then
    WHERE is_missing GROUP BY cycle_date
    UNION ALL
    SELECT cycle_date, 'mismatch', count(*) FROM bad_then GROUP BY cycle_date
)
SELECT *, CASE WHEN cycle_date = {TODAY} OR EXISTS (
                   FROM counts later WHERE later.cycle_date = counts.cycle_date + 1
                       AND later.check_name = counts.check_name
                       AND later.bad_rows = counts.bad_rows)
               THEN 'Unresolved' ELSE 'Resolved' END AS status
FROM counts WHERE bad_rows > 1"""
