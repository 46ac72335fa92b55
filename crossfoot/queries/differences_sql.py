"""Expected results for the queries in `differences`, in DuckDB SQL."""

from crossfoot.presets import FEE_KEYS, FEE_VALUES
from crossfoot.queries.context_sql import NAMES_DIFFER, REPLAYED_KEYS, RUN_TIME

_BOTH_NAMES = """s.actor_id, s.first_name AS source_first_name, s.last_name AS source_last_name,
    t.first_name AS target_first_name, t.last_name AS target_last_name"""
_PAIRED = "actor s LEFT JOIN sub_actor t ON s.actor_id = t.actor_id"
_FEE_SIDES = """(SELECT *, true AS is_source FROM fee_line
    UNION ALL SELECT *, false FROM sub_fee_line)"""
_SIDE_COUNTS = """count(*) FILTER (is_source) AS source_rows,
    count(*) FILTER (NOT is_source) AS target_rows"""
_WITH_SINGLE_LINES = """
WITH s AS (FROM fee_line QUALIFY count(*) OVER (PARTITION BY production_id, line_no) = 1),
     t AS (FROM sub_fee_line QUALIFY count(*) OVER (PARTITION BY production_id, line_no) = 1)
"""

MISSING_ROWS = "SELECT * FROM actor ANTI JOIN sub_actor USING (actor_id)"

MISMATCHED_ROWS = f"""
SELECT {_BOTH_NAMES}, t.actor_id IS NULL AS is_missing
FROM {_PAIRED} WHERE t.actor_id IS NULL OR {NAMES_DIFFER}"""

MISMATCHES_IGNORING_CASE_AND_ACCENTS = f"""
SELECT {_BOTH_NAMES}, t.actor_id IS NULL AS is_missing
FROM {_PAIRED}
WHERE t.actor_id IS NULL
   OR rtrim(lower(strip_accents(s.first_name)), ' ')
      <> rtrim(lower(strip_accents(t.first_name)), ' ')
   OR rtrim(lower(strip_accents(s.last_name)), ' ')
      <> rtrim(lower(strip_accents(t.last_name)), ' ')"""

MISMATCH_CAUSES = f"""
SELECT {_BOTH_NAMES},
    CASE WHEN s.first_name IS NULL OR s.last_name IS NULL THEN 'null_value'
         WHEN s.first_name = t.last_name AND s.last_name = t.first_name THEN 'swapped'
         WHEN trim(s.first_name, ' ') = trim(t.first_name, ' ')
              AND trim(s.last_name, ' ') = trim(t.last_name, ' ') THEN 'spaces'
         WHEN lower(s.first_name) = lower(t.first_name)
              AND lower(s.last_name) = lower(t.last_name) THEN 'case'
         WHEN strip_accents(s.first_name) = strip_accents(t.first_name)
              AND strip_accents(s.last_name) = strip_accents(t.last_name) THEN 'accents'
         WHEN starts_with(s.first_name, t.first_name)
              AND starts_with(s.last_name, t.last_name) THEN 'truncated'
         ELSE 'other' END AS cause
FROM actor s JOIN sub_actor t ON s.actor_id = t.actor_id
WHERE s.first_name IS DISTINCT FROM t.first_name OR s.last_name IS DISTINCT FROM t.last_name"""

TWO_WAY_DIFF = """
WITH source AS (SELECT *, count(*) OVER (PARTITION BY actor_id) AS copies FROM actor),
paired AS (
    SELECT coalesce(s.actor_id, t.actor_id) AS actor_id, coalesce(copies, 0) AS source_rows,
           t.actor_id IS NOT NULL AS in_target,
           concat_ws(',',
               CASE WHEN s.first_name IS DISTINCT FROM t.first_name THEN 'first_name' END,
               CASE WHEN s.last_name IS DISTINCT FROM t.last_name THEN 'last_name' END,
               CASE WHEN s.last_update IS DISTINCT FROM t.last_update THEN 'last_update' END
           ) AS changed
    FROM source s FULL JOIN sub_actor t ON s.actor_id = t.actor_id
)
SELECT DISTINCT actor_id,
       CASE WHEN actor_id IS NULL THEN 'null_key' WHEN source_rows = 0 THEN 'target_only'
            WHEN source_rows > 1 THEN 'source_repeated' WHEN NOT in_target THEN 'source_only'
            WHEN changed <> '' THEN 'changed' END AS kind,
       source_rows, CASE WHEN kind = 'changed' THEN changed END AS changed_columns
FROM paired WHERE kind IS NOT NULL"""

MISSING_KEY_RUNS = """
WITH source_keys AS (
    SELECT actor_id, count(*) AS copies, actor_id IN (SELECT actor_id FROM sub_actor) AS present
    FROM actor WHERE actor_id IS NOT NULL GROUP BY actor_id
), runs AS (SELECT *, sum(present::INTEGER) OVER (ORDER BY actor_id) AS run FROM source_keys)
SELECT min(actor_id) AS first_id, max(actor_id) AS last_id, count(*) AS missing_keys,
       sum(copies)::BIGINT AS source_rows
FROM runs WHERE NOT present GROUP BY run"""

INCREMENTAL_RECONCILE = f"""
WITH due AS (
    SELECT actor_id, CASE WHEN min(side) = max(side) THEN min(side) ELSE 'both' END AS touched
    FROM (SELECT *, 'source' AS side FROM actor UNION ALL SELECT *, 'target' FROM sub_actor)
    WHERE actor_id IS NOT NULL AND (last_update IS NULL OR last_update > {RUN_TIME} - to_hours(24))
    GROUP BY actor_id
)
SELECT due.actor_id,
       CASE WHEN count(s.actor_id) = 0 THEN 'target_only' WHEN count(t.actor_id) = 0 THEN 'missing'
            WHEN bool_or({NAMES_DIFFER}) THEN 'differs' ELSE 'equal' END AS verdict,
       touched
FROM due
LEFT JOIN actor s ON s.actor_id = due.actor_id
LEFT JOIN sub_actor t ON t.actor_id = due.actor_id
GROUP BY due.actor_id, touched"""

BISECT_DIFFERENCES = f"""
WITH contents AS (
    SELECT actor_id, {_SIDE_COUNTS}
    FROM (SELECT *, true AS is_source FROM actor UNION ALL SELECT *, false FROM sub_actor)
    WHERE actor_id IS NOT NULL GROUP BY actor_id, first_name, last_name
), placed AS (
    SELECT *, unnest([1::BIGINT << (8 * level) FOR level IN range(7)]) AS range_width FROM contents
)
SELECT range_width, actor_id & -range_width AS range_start,
       sum(source_rows)::BIGINT AS source_rows, sum(target_rows)::BIGINT AS target_rows
FROM placed GROUP BY 1, 2 HAVING bool_or(placed.source_rows <> placed.target_rows)"""

_CELL_TESTS = {name: f"s.{name} IS DISTINCT FROM t.{name}" for name in FEE_VALUES} | {
    "amount": "(s.amount IS NULL) <> (t.amount IS NULL) OR abs(s.amount - t.amount) > 0.01"
}
COMPOSITE_KEY_CELL_DIFF = _WITH_SINGLE_LINES + " UNION ALL ".join(
    f"""SELECT production_id, line_no, '{name}' AS column_name,
               s.{name}::VARCHAR AS source_value, t.{name}::VARCHAR AS target_value
        FROM s JOIN t USING (production_id, line_no) WHERE {mismatch_condition}"""
    for name, mismatch_condition in _CELL_TESTS.items()
)

KEYLESS_ROW_DIFF = f"""
SELECT production_id, line_no, actor_id, work_date, amount, currency, note, {_SIDE_COUNTS}
FROM {_FEE_SIDES} GROUP BY ALL HAVING source_rows <> target_rows"""

CONTROL_TOTALS = f"""
SELECT *, (target_amount - source_amount)::DECIMAL(28, 2) AS difference,
       source_rows = target_rows AND source_amount = target_amount AS balanced
FROM (
    SELECT work_date, currency, {_SIDE_COUNTS},
           coalesce(sum(amount) FILTER (is_source), 0)::DECIMAL(28, 2) AS source_amount,
           coalesce(sum(amount) FILTER (NOT is_source), 0)::DECIMAL(28, 2) AS target_amount
    FROM {_FEE_SIDES} GROUP BY ALL
)"""

AMOUNT_ERROR_CAUSES = f"""{_WITH_SINGLE_LINES}
SELECT s.currency,
       CASE WHEN s.amount IS NULL OR t.amount IS NULL THEN 'null_value'
            WHEN s.amount + t.amount = 0 THEN 'sign_flipped'
            WHEN t.amount IN (s.amount * 100, round(s.amount * 0.01, 2)) THEN 'factor_of_100'
            WHEN t.amount IN (floor(s.amount), ceil(s.amount)) THEN 'whole_units'
            WHEN abs(t.amount - s.amount) < 1 THEN 'off_by_cents' ELSE 'other' END AS cause,
       count(*) AS lines,
       sum(coalesce(t.amount, 0) - coalesce(s.amount, 0))::DECIMAL(28, 2) AS net_error,
       sum(abs(coalesce(t.amount, 0) - coalesce(s.amount, 0)))::DECIMAL(28, 2) AS gross_error
FROM s JOIN t USING (production_id, line_no)
WHERE s.amount IS DISTINCT FROM t.amount GROUP BY 1, 2"""

COLUMN_PROFILE_COMPARE = f"""
SELECT *, source_nulls = target_nulls AND source_distinct = target_distinct
          AND source_min IS NOT DISTINCT FROM target_min
          AND source_max IS NOT DISTINCT FROM target_max AS agrees
FROM (WITH sides AS {_FEE_SIDES} %s)""" % " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
               count(*) FILTER (is_source AND {name} IS NULL) AS source_nulls,
               count(*) FILTER (NOT is_source AND {name} IS NULL) AS target_nulls,
               count(DISTINCT {name}) FILTER (is_source) AS source_distinct,
               count(DISTINCT {name}) FILTER (NOT is_source) AS target_distinct,
               (min({name}) FILTER (is_source))::VARCHAR AS source_min,
               (min({name}) FILTER (NOT is_source))::VARCHAR AS target_min,
               (max({name}) FILTER (is_source))::VARCHAR AS source_max,
               (max({name}) FILTER (NOT is_source))::VARCHAR AS target_max
        FROM sides""" for name in (*FEE_KEYS, *FEE_VALUES)
)

BAD_ROW_IMPACT = f"""
WITH bad AS (SELECT s.actor_id FROM {_PAIRED} WHERE t.actor_id IS NULL OR {NAMES_DIFFER}),
lines AS (SELECT *, EXISTS (FROM bad WHERE bad.actor_id = fee_line.actor_id) AS hit FROM fee_line)
SELECT production_id, currency, count(*) AS total_lines, count(*) FILTER (hit) AS affected_lines,
       count(DISTINCT actor_id) FILTER (hit) AS affected_actors,
       coalesce(sum(amount) FILTER (hit), 0)::DECIMAL(28, 2) AS affected_amount
FROM lines GROUP BY ALL HAVING affected_lines > 0"""

STALE_ROW_DIAGNOSIS = f"""
WITH latest AS (
    FROM actor_changes
    QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY change_id DESC) = 1
)
SELECT s.actor_id,
       CASE WHEN c.change_id IS NULL THEN 'no_changes'
            WHEN c.op = 'delete' OR c.first_name IS DISTINCT FROM s.first_name
                 OR c.last_name IS DISTINCT FROM s.last_name THEN 'not_captured'
            WHEN c.applied_at IS NULL THEN 'not_applied' ELSE 'altered_in_target' END AS cause,
       c.change_id AS latest_change_id,
       (SELECT max(change_id) FROM actor_changes shown
        WHERE shown.actor_id = t.actor_id AND shown.op <> 'delete'
          AND shown.first_name = t.first_name AND shown.last_name = t.last_name) AS target_change_id
FROM {_PAIRED} LEFT JOIN latest c ON c.actor_id = s.actor_id
WHERE s.actor_id IS NOT NULL AND (t.actor_id IS NULL OR {NAMES_DIFFER})"""

BAD_KEY_TURNOVER = f"""
WITH {REPLAYED_KEYS},
moves AS (
    SELECT coalesce(bad.cycle_date, was.cycle_date + 1) AS cycle_date,
           bad.actor_id IS NOT NULL AS is_bad, was.actor_id IS NOT NULL AS was_bad
    FROM bad_then bad
    FULL JOIN bad_then was ON bad.actor_id = was.actor_id AND bad.cycle_date = was.cycle_date + 1
)
SELECT cycle_date, count(*) FILTER (is_bad AND NOT was_bad) AS newly_bad,
       count(*) FILTER (is_bad AND was_bad) AS still_bad,
       count(*) FILTER (was_bad AND NOT is_bad) AS healed
FROM runs LEFT JOIN moves USING (cycle_date) GROUP BY cycle_date"""
