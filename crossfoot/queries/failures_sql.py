"""Expected results for the queries in `failures`, in DuckDB SQL."""

from crossfoot.queries.context_sql import REPORTED_COUNT, TODAY

_EPISODES = """
cycles AS (
    SELECT cycle_date, row_number() OVER (ORDER BY cycle_date) AS cycle_no
    FROM (SELECT DISTINCT cycle_date FROM reconciliation_failures WHERE cycle_date IS NOT NULL)
), episodes AS (
    SELECT *,
           cycle_no - dense_rank() OVER (PARTITION BY failure_message ORDER BY cycle_no) AS episode
    FROM reconciliation_failures JOIN cycles USING (cycle_date) WHERE failure_message IS NOT NULL
)"""

_CHECK_DAYS = """
check_days AS (
    SELECT DISTINCT failure_message, cycle_date FROM reconciliation_failures
    WHERE failure_message IS NOT NULL AND cycle_date IS NOT NULL
)"""

CYCLE_REPORT = f"SELECT * FROM reconciliation_failures WHERE cycle_date = {TODAY}"

RESOLVE_CLEARED_FAILURES = f"""
WITH today AS (FROM reconciliation_failures WHERE cycle_date = {TODAY}),
judged AS (
    SELECT *,
           NOT EXISTS (FROM today WHERE today.failure_message = earlier.failure_message
                                    AND today.failure_details = earlier.failure_details) AS cleared,
           EXISTS (FROM today WHERE today.failure_message = earlier.failure_message) AS recurs
    FROM reconciliation_failures earlier WHERE cycle_date = {TODAY} - 1
)
SELECT id, cleared, recurs AS message_recurs,
       CASE WHEN cleared THEN 'Resolved' ELSE status END AS status, ticket
FROM judged"""

CLOSE_STALE_FAILURES = f"""
WITH {_EPISODES}
SELECT id, failure.cycle_date, min(cycles.cycle_date) AS cleared_on,
       (cleared_on - failure.cycle_date)::INTEGER AS days_open
FROM reconciliation_failures failure
JOIN cycles ON cycles.cycle_date > failure.cycle_date
ANTI JOIN reconciliation_failures again ON again.cycle_date = cycles.cycle_date
    AND again.failure_message = failure.failure_message
    AND again.failure_details = failure.failure_details
WHERE status = 'Unresolved' GROUP BY id, failure.cycle_date"""

LEDGER_ARCHIVE = """
SELECT date_trunc('month', cycle_date)::DATE AS month_start,
       count(*) FILTER (status = 'Resolved' AND cycle_date < DATE '2023-10-11') AS archived_rows,
       count(*) - archived_rows AS kept_rows
FROM reconciliation_failures GROUP BY 1"""

FAILURE_EPISODES = f"""
WITH {_EPISODES},
folded AS (
    SELECT failure_message, min(cycle_date) AS first_date, max(cycle_date) AS last_date,
           count(DISTINCT cycle_date) AS cycles, count(*) AS ledger_rows,
           count(DISTINCT nullif(ticket, '')) AS tickets
    FROM episodes GROUP BY failure_message, episode
)
SELECT *, (SELECT min(cycle_date) FROM cycles WHERE cycle_date > last_date) AS recovered_on
FROM folded"""

CARRY_TICKET_FORWARD = f"""
WITH {_EPISODES}
SELECT id, min(cycle_date) OVER so_far AS episode_start,
       first_value(nullif(ticket, '') IGNORE NULLS) OVER so_far AS carried_ticket,
       (nullif(ticket, '') <> carried_ticket) IS TRUE AS redundant
FROM episodes WINDOW so_far AS (PARTITION BY failure_message, episode ORDER BY cycle_date, id)"""

FALSE_RESOLUTIONS = f"""
WITH counted AS (
    SELECT *, {REPORTED_COUNT} AS n, substr(failure_details, strpos(failure_details, ' ')) AS rest
    FROM reconciliation_failures WHERE n IS NOT NULL
)
SELECT a.id, a.cycle_date, a.n AS bad_rows, max(b.n) AS next_bad_rows,
       CASE sign(max(b.n) - a.n) WHEN 1 THEN 'worse' WHEN -1 THEN 'better' ELSE 'same' END AS trend
FROM counted a JOIN counted b
    ON b.cycle_date = a.cycle_date + 1 AND a.failure_message = b.failure_message AND a.rest = b.rest
WHERE a.status = 'Resolved' GROUP BY a.id, a.cycle_date, a.n"""

FAILURE_COUNT_SPIKES = f"""
WITH daily AS (
    SELECT failure_message, cycle_date, sum({REPORTED_COUNT})::BIGINT AS bad_rows
    FROM reconciliation_failures GROUP BY ALL HAVING bad_rows IS NOT NULL
)
SELECT a.failure_message, a.cycle_date, a.bad_rows, median(b.bad_rows)::DOUBLE AS baseline,
       count(*) AS history_days
FROM daily a JOIN daily b
    ON a.failure_message = b.failure_message AND a.cycle_date - b.cycle_date BETWEEN 1 AND 28
GROUP BY 1, 2, 3 HAVING history_days >= 5 AND a.bad_rows > 3 * baseline"""

OPEN_BACKLOG_AGING = f"""
SELECT failure_message, count(*) AS open_rows,
       count(*) FILTER (days <= 1) AS up_to_1_day,
       count(*) FILTER (days > 1 AND days <= 7) AS up_to_7_days,
       count(*) FILTER (days > 7 AND days <= 30) AS up_to_30_days,
       count(*) FILTER (days > 30) AS older,
       count(*) - count(days) AS undated,
       count(*) - count(nullif(ticket, '')) AS without_ticket,
       min(cycle_date) AS oldest_date
FROM (SELECT *, {TODAY} - cycle_date AS days FROM reconciliation_failures)
WHERE status = 'Unresolved' GROUP BY failure_message"""

CHECK_SCORECARD = f"""
WITH {_EPISODES},
failed AS (SELECT DISTINCT failure_message, cycle_date, cycle_no FROM episodes),
scores AS (
    SELECT date_trunc('month', a.cycle_date)::DATE AS month_start, a.failure_message,
           count(*) AS failed_cycles, count(*) - count(b.cycle_no) AS onsets
    FROM failed a
    LEFT JOIN failed b ON a.failure_message = b.failure_message AND b.cycle_no = a.cycle_no - 1
    GROUP BY ALL
)
SELECT month_start, failure_message, failed_cycles,
       1 - failed_cycles / (SELECT count(*) FROM cycles
                            WHERE date_trunc('month', cycle_date) = month_start) AS pass_rate,
       onsets, rank() OVER (PARTITION BY month_start ORDER BY failed_cycles DESC) AS worst_rank
FROM scores"""

DAILY_LEDGER_SUMMARY = f"""
WITH {_CHECK_DAYS},
calendar AS (
    SELECT unnest(generate_series(min(cycle_date), max(cycle_date), INTERVAL 1 DAY))::DATE AS today
    FROM reconciliation_failures
), totals AS (
    SELECT today, count(id) AS ledger_rows, count(*) FILTER (status = 'Unresolved') AS unresolved,
           count(*) FILTER (status = 'Resolved') AS resolved
    FROM calendar LEFT JOIN reconciliation_failures ON cycle_date = today GROUP BY today
), a_day_on AS (SELECT failure_message, cycle_date + 1 AS cycle_date FROM check_days)
SELECT today AS cycle_date, ledger_rows, unresolved, resolved,
       (SELECT count(*) FROM check_days c WHERE c.cycle_date = today) AS failing_checks,
       (SELECT count(*) FROM (FROM check_days EXCEPT FROM a_day_on) c
        WHERE c.cycle_date = today) AS new_checks,
       (SELECT count(*) FROM (FROM a_day_on EXCEPT FROM check_days) c
        WHERE c.cycle_date = today) AS recovered_checks,
       (sum(unresolved) OVER (ORDER BY today))::BIGINT AS backlog
FROM totals"""

INCIDENT_GROUPS = f"""
WITH RECURSIVE {_CHECK_DAYS},
sized AS (SELECT *, count(*) OVER (PARTITION BY failure_message) AS size FROM check_days),
linked AS (
    SELECT a.failure_message AS one, b.failure_message AS other
    FROM sized a JOIN sized b USING (cycle_date) WHERE a.failure_message <> b.failure_message
    GROUP BY 1, 2, a.size, b.size
    HAVING count(*) >= 10 AND 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached(failure_message, other) AS (
    SELECT failure_message, failure_message FROM check_days
    UNION
    SELECT failure_message, linked.other FROM reached JOIN linked ON linked.one = reached.other
)
SELECT failure_message, min(other) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE one = failure_message) AS links
FROM reached GROUP BY failure_message"""
