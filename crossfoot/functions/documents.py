"""Build and parse JSON payloads for the issue tracker."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# String constants for ticket summaries, descriptions and comments.
SUMMARY_SEPARATOR = " - "
DETAILS_LABEL = "Failure Details: "
MESSAGE_LABEL = "Failure Message: "
COMMENT_HEADING = "SQL Query check:"
CODE_FENCE = "```"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class TicketTemplate:
    """The tracker project and issue type for new tickets."""

    project_key: str = "KAN"
    issue_type: str = "Feature"


DEFAULT_TEMPLATE = TicketTemplate()


def parse_json_document(body: Column | str, schema: str) -> Column:
    """Parse `body` as `schema`, returning null unless it is exactly one valid JSON document.

    Spark's JSON parsers ignore trailing content after the first value. To detect it, the body is
    wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    A field of the wrong type becomes null without affecting other fields. Duplicate keys resolve
    to the last value. The variant parser rejects them, so only rejected documents are reparsed.
    """
    sentinel = F.xxhash64(body).cast("string")
    wrapped_json = F.concat(F.lit("["), body, F.lit(","), sentinel, F.lit("]"))
    is_valid = (
        F.get(F.from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel
    )

    def extract_document(variant: Column) -> Column:
        has_sentinel = F.try_variant_get(variant, "$[1]", "string") == sentinel
        parsed = F.when(has_sentinel, F.try_variant_get(variant, "$[0]", schema))
        return parsed.when(variant.isNull() & is_valid, F.from_json(body, schema))

    return F.transform(F.array(F.try_parse_json(wrapped_json)), extract_document)[0]


def extract_json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def build_ticket_summary() -> Column:
    """Build a ledger row's ticket summary, which is also the ticket deduplication key."""
    return F.concat(
        F.col("cycle_date").cast("string"), F.lit(SUMMARY_SEPARATOR), "failure_message"
    )


def build_ticket_payload(template: TicketTemplate = DEFAULT_TEMPLATE) -> Column:
    """Build the ticket creation payload for a ledger row."""
    description = F.concat(
        F.lit(DETAILS_LABEL),
        "failure_details",
        F.lit(f"\n\n{MESSAGE_LABEL}"),
        "failure_message",
    )
    fields = _build_struct(
        project=_build_struct(key=template.project_key),
        summary=build_ticket_summary(),
        description=_build_rich_text(description),
        issuetype=_build_struct(name=template.issue_type),
    )
    return F.to_json(_build_struct(fields=fields))


def extract_payload_description(payload: Column | str) -> Column:
    """Extract the description text from a payload created by `build_ticket_payload`."""
    return F.get_json_object(payload, "$.fields.description.content[0].content[0].text")


def build_comment_payload(rule_text: Column) -> Column:
    """Build the payload for a ticket comment that quotes a rule."""
    return F.to_json(
        _build_struct(
            body=_build_rich_text(COMMENT_HEADING, CODE_FENCE, rule_text, CODE_FENCE)
        )
    )


def _build_rich_text(*texts: Column | str) -> Column:
    paragraphs = [
        _build_struct(
            type="paragraph", content=F.array(_build_struct(type="text", text=text))
        )
        for text in texts
    ]
    return _build_struct(type="doc", version=1, content=F.array(*paragraphs))


def _build_struct(**fields: Column | str | int) -> Column:
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])
