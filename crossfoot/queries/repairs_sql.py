"""Expected results for the queries in `repairs`, in DuckDB SQL."""

from crossfoot.queries.context_sql import (
    LATEST_VALID_ROWS,
    MERGED_TARGET,
    NAMES_DIFFER,
    NUMBERED_SOURCE,
)

LOAD_CONSTRAINT_CHECK = """
WITH counts AS (
    SELECT count(*) - count(actor_id) AS key_null,
           count(actor_id) - count(DISTINCT actor_id) AS key_repeated,
           count(*) FILTER (actor_id < 0) AS key_negative,
           count(*) FILTER (actor_id > 65535) AS key_too_large,
           count(*) - count(first_name) AS first_name_null,
           count(*) - count(last_name) AS last_name_null,
           count(*) - count(last_update) AS last_update_null,
           count(*) FILTER (length(first_name) > 45) AS first_name_length,
           count(*) FILTER (length(last_name) > 45) AS last_name_length
    FROM actor
)
SELECT *, bad_rows = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME constraint_name VALUE bad_rows)"""

SETUP_AND_FIRST_LOAD = (
    f"WITH {NUMBERED_SOURCE} SELECT n AS actor_id, * EXCLUDE (n) FROM numbered"
)

REPAIR_APPEND_ALL = f"""
WITH {NUMBERED_SOURCE}
SELECT *, false AS appended FROM sub_actor UNION ALL SELECT *, true FROM appended"""

REPAIR_MISSING_ONLY = f"""
WITH {LATEST_VALID_ROWS}
SELECT *, false AS inserted FROM sub_actor
UNION ALL SELECT *, true FROM chosen ANTI JOIN sub_actor USING (actor_id)"""

SYNC_TARGET_MERGE = f"""
WITH {LATEST_VALID_ROWS}
SELECT s.actor_id, CASE WHEN t.actor_id IS NULL THEN 'insert' ELSE 'update' END AS action,
       s.first_name, s.last_name, s.last_update
FROM chosen s LEFT JOIN sub_actor t ON s.actor_id = t.actor_id
WHERE t.actor_id IS NULL OR {NAMES_DIFFER}
UNION ALL
SELECT actor_id, 'delete', first_name, last_name, last_update
FROM sub_actor ANTI JOIN actor USING (actor_id)"""

UPSERT_TARGET_CHANGES = f"WITH {MERGED_TARGET} SELECT * FROM merged"

RELOAD_DIFFERING_DATES = """
WITH contents AS (
    SELECT work_date, count(*) FILTER (is_source) AS s, count(*) FILTER (NOT is_source) AS t
    FROM (SELECT *, true AS is_source FROM fee_line UNION ALL SELECT *, false FROM sub_fee_line)
    GROUP BY production_id, line_no, actor_id, work_date, amount, currency, note
)
SELECT work_date,
       CASE WHEN bool_and(s = t) THEN 'kept' WHEN sum(s) = 0 THEN 'dropped'
            ELSE 'reloaded' END AS action,
       sum(t)::BIGINT AS rows_before, sum(s)::BIGINT AS rows_after
FROM contents GROUP BY work_date"""

UNDO_REPEATED_REPAIR = """
WITH target AS (
    SELECT *, EXISTS (FROM actor s WHERE s.actor_id = t.actor_id) AS known,
           (SELECT count(*) FROM actor s WHERE s.first_name = t.first_name
                AND s.last_name = t.last_name AND s.last_update = t.last_update) AS in_source
    FROM sub_actor t
)
SELECT actor_id, first_value(actor_id) OVER ranking AS kept_id
FROM target
WINDOW ranking AS (PARTITION BY first_name, last_name, last_update ORDER BY known DESC, actor_id)
QUALIFY NOT known AND row_number() OVER ranking > greatest(in_source, 1)"""

REKEY_CROSSWALK = """
WITH source AS (SELECT * FROM actor WHERE COLUMNS(*) IS NOT NULL),
one_sided AS (
    SELECT *, true AS is_source FROM (FROM source EXCEPT FROM sub_actor)
    UNION ALL SELECT *, false FROM (FROM sub_actor EXCEPT FROM source)
), ranked AS (
    SELECT *, row_number() OVER (side ORDER BY actor_id) AS place, count(*) OVER side AS size
    FROM one_sided WINDOW side AS (PARTITION BY first_name, last_name, last_update, is_source)
)
SELECT t.actor_id AS target_id, s.actor_id AS source_id, s.size > 1 OR t.size > 1 AS ambiguous
FROM ranked s JOIN ranked t USING (first_name, last_name, last_update, place)
WHERE s.is_source AND NOT t.is_source"""
