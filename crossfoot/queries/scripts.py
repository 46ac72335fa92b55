"""Example user scripts for reconciling the bundled tables."""

from crossfoot.presets import COMPLETENESS_CHECK, VALUE_CHECK

_INSERT_FAILURE = (
    "INSERT INTO reconciliation_failures (failure_message, failure_details, cycle_date)"
)
_MISSING_FEE_LINES = """fee_line ANTI JOIN (SELECT DISTINCT production_id, line_no FROM sub_fee_line)
    USING (production_id, line_no)"""


def _build_checks_sql(missing_message: str, mismatch_message: str) -> str:
    return f"""
-- Source rows whose key the copy lacks; a single one is tolerated.
{_INSERT_FAILURE}
SELECT '{missing_message}', count(*) || ' row(s)', CURRENT_DATE
FROM actor ANTI JOIN sub_actor USING (actor_id)
HAVING count(*) > 1;

-- Those, and rows whose names don't agree.
{_INSERT_FAILURE}
WITH bad AS (
    SELECT count_if(t.actor_id IS NULL OR s.first_name <> t.first_name
                    OR s.last_name <> t.last_name) AS n
    FROM actor s LEFT JOIN sub_actor t ON s.actor_id = t.actor_id
)
SELECT '{mismatch_message}', n || ' row(s)', CURRENT_DATE FROM bad WHERE n > 1;

/* Lines that never reached the copy, by production. */
{_INSERT_FAILURE}
SELECT 'Fee lines missing', count(*) || ' row(s)', CURRENT_DATE
FROM {_MISSING_FEE_LINES}
WHERE production_id IS NOT NULL GROUP BY production_id HAVING count(*) > 1;
"""


CHECK_AND_RESOLVE = f"""
-- A rerun starts afresh, but keeps what has a ticket.
DELETE FROM reconciliation_failures WHERE cycle_date = CURRENT_DATE AND ticket IS NULL;
{_build_checks_sql("Actors missing", "Actors differ")}
-- Yesterday's failures that did not come back.
CREATE TEMPORARY TABLE cleared AS
SELECT id FROM reconciliation_failures
ANTI JOIN (
    SELECT DISTINCT failure_message, failure_details FROM reconciliation_failures
    WHERE cycle_date = CURRENT_DATE
) USING (failure_message, failure_details)
WHERE cycle_date = CURRENT_DATE - 1;

UPDATE reconciliation_failures f JOIN cleared ON cleared.id = f.id SET f.status = 'Resolved';

DROP TEMPORARY TABLE cleared;
"""

CHECK_FOR_TICKETS = f"""
DELETE FROM reconciliation_failures WHERE cycle_date = CURRENT_DATE;
{_build_checks_sql(COMPLETENESS_CHECK.message, VALUE_CHECK.message)}
-- The same lines by currency. These messages stand in no statement, so they get no ticket.
{_INSERT_FAILURE}
SELECT concat('Unposted ', currency, ' fees'), count(*) || ' row(s)', CURRENT_DATE
FROM {_MISSING_FEE_LINES}
WHERE currency IS NOT NULL GROUP BY currency HAVING count(*) > 1;
"""

# Deletes all ledger rows first, so no changes may be committed if the backup is missing.
RESTORE_FROM_BACKUP = f"""
DELETE FROM reconciliation_failures;

{_INSERT_FAILURE}
SELECT failure_message, failure_details, cycle_date FROM ledger_backup;
"""
