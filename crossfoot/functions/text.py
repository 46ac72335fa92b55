"""Text predicates and normalisation."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(column: str) -> Column:
    """Return true if the column is neither null nor empty. Whitespace counts as text."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def strip_accents(text: Column | str) -> Column:
    """Apply canonical Unicode decomposition (NFD) and remove combining marks.

    Spark has no normalisation function, so this uses an Arrow UDF. It is marked non-deterministic
    to stop Catalyst from pushing it below upstream joins and filters, so that only the few
    remaining rows are sent from the JVM to Python.
    """

    def strip_marks(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_normalize(texts, "NFD"), r"\p{M}", "")

    return F.arrow_udf(strip_marks, "string").asNondeterministic()(text)
