"""Declared schemas of the tables that the jobs read."""

ACTOR = "actor_id bigint, first_name string, last_name string, last_update timestamp"

FEE_LINE = (
    "production_id bigint, line_no bigint, actor_id bigint, work_date date, "
    "amount decimal(12,2), currency string, note string, posted_at timestamp"
)

LEDGER_TABLE = "reconciliation_failures"
LEDGER = (
    "id bigint, failure_message string, failure_details string, cycle_date date, "
    "status string, created_at timestamp, ticket string"
)

SCHEMAS = {
    "actor": ACTOR,
    "sub_actor": ACTOR,
    "actor_changes": (
        f"change_id bigint, op string, {ACTOR}, changed_at timestamp, applied_at timestamp"
    ),
    "fee_line": FEE_LINE,
    "sub_fee_line": FEE_LINE,
    LEDGER_TABLE: LEDGER,
    "rule_catalog": "ordinal bigint, rule_text string",
    "check_rules": (
        "rule_id bigint, failure_message string, details_suffix string, source_table string, "
        "target_table string, key_columns array<string>, compare_columns array<string>, "
        "include_missing boolean, null_safe boolean, threshold bigint"
    ),
    "sql_rules": (
        "rule_id bigint, failure_message string, rule_text string, details_suffix string, "
        "threshold bigint, weight_column string"
    ),
    "search_responses": "page_no bigint, status_code int, body string, fetched_at timestamp",
    "create_receipts": (
        "receipt_id bigint, summary string, status_code int, body string, received_at timestamp"
    ),
    "comment_receipts": (
        "receipt_id bigint, issue_key string, status_code int, body string, received_at timestamp"
    ),
}

COMMENT_REQUESTS = "issue_key string, payload string, cycle_date date"

# Partial schemas of the tracker's JSON responses, covering only the fields that are read.
SEARCH_BODY = (
    "struct<issues: array<struct<"
    "key: string, fields: struct<summary: string, status: struct<name: string>>>>>"
)
RECEIPT_BODY = "struct<key: variant>"
