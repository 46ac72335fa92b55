"""Built-in configuration: `actor` is replicated to `sub_actor`, and `fee_line` to `sub_fee_line`.

No operator or job depends on these tables. To reconcile other tables, configure them the same way.
"""

from decimal import Decimal

from crossfoot.operators.arrivals import ArrivalSpec
from crossfoot.operators.constraints import key_at_most, max_length, not_null
from crossfoot.operators.repair import TargetSpec
from crossfoot.operators.rules import ComparisonRule
from crossfoot.sources import schemas

MAX_NAME_LENGTH = 45
MAX_SMALL_KEY = 65_535

ACTORS = TargetSpec(
    schema=schemas.ACTOR,
    key="actor_id",
    values=("first_name", "last_name"),
    stamp="last_update",
    value_constraints=(
        not_null("first_name"),
        not_null("last_name"),
        max_length("first_name", MAX_NAME_LENGTH),
        max_length("last_name", MAX_NAME_LENGTH),
    ),
)

# Unique, non-null key columns by table.
PRIMARY_KEYS = {"sub_actor": ACTORS.key}

# Constraints that rows must satisfy to be loaded unchanged into a target with a 16-bit key.
STRICT_ACTOR_CONSTRAINTS = (
    *ACTORS.keyed_constraints,
    key_at_most(ACTORS.key, MAX_SMALL_KEY),
    not_null(ACTORS.stamp),
)

# The two daily checks. Existing ledgers and tickets identify them by their message and details.
COMPLETENESS_CHECK = ComparisonRule(
    rule_id=1,
    message="Mismatch in reconciliation - Source vs Target",
    details_suffix=" Actor(s) missing in sub_actor table",
    source="actor",
    target="sub_actor",
    keys=(ACTORS.key,),
    unique_target=True,
)
VALUE_CHECK = ComparisonRule(
    rule_id=2,
    message="Mismatch in reconciliation - Data Validation between source and target",
    details_suffix=" Actor(s) with mismatched details between actor and sub_actor tables",
    source="actor",
    target="sub_actor",
    keys=(ACTORS.key,),
    columns=ACTORS.values,
    unique_target=True,
)
DAILY_CHECKS = (COMPLETENESS_CHECK, VALUE_CHECK)

FEE_KEYS = ("production_id", "line_no")
FEE_VALUES = ("actor_id", "work_date", "amount", "currency", "note")
FEE_TOLERANCES = {"amount": Decimal("0.01")}
FEE_ARRIVALS = ArrivalSpec(
    keys=FEE_KEYS, values=("amount", "currency"), time="posted_at"
)
