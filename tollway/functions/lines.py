"""Column expressions that check and parse raw report lines.

A line is well formed when, split on commas, it has at least eight fields and
each of the first eight is an optional ``+`` or ``-`` followed by ASCII digits
only, with a value that fits a 64-bit long (fields 1-2) or a 32-bit int
(fields 3-8). Later fields are ignored. Nothing is trimmed or forgiven: spaces,
quotes, decimal points, tabs, carriage returns and non-ASCII digits all fail.

Every check is a built-in expression, so parsing runs inside whole-stage code
generation with no Python on the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import REPORT_FIELD_TYPES, REPORT_FIELDS

# \A and \z anchor the whole field; Java's $ would also accept a trailing
# line break such as "60\r".
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

TOO_FEW_FIELDS = "too_few_fields"
NOT_AN_INTEGER = "not_an_integer"
OUT_OF_RANGE = "out_of_range"


# Fast path: eight comma-separated integers whose digit counts prove they fit
# (at most 18 significant digits in the two 64-bit fields, 9 in the six 32-bit
# ones), then optionally a comma and anything at all. Nearly every line takes
# this one regex; only lines that miss it get the field-by-field checks.
PLAINLY_WELL_FORMED = r"(?s)\A[+-]?0*[0-9]{1,18},[+-]?0*[0-9]{1,18}(?:,[+-]?0*[0-9]{1,9}){6}(?:,.*)?\z"


def split_fields(line: Column | str) -> Column:
    """The first eight comma-separated fields (a ninth piece holds the rest),
    keeping empty ones; a blank line is one empty field."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, ",", len(REPORT_FIELDS) + 1)


def field_status(fields: Column, index: int) -> Column:
    """Reason field ``index`` (0-based) fails, or null when it is a valid value."""
    text = F.get(fields, index)
    value = text.try_cast(REPORT_FIELD_TYPES[index])
    return (
        F.when(~text.rlike(INTEGER_TEXT), F.lit(NOT_AN_INTEGER))
        .when(value.isNull(), F.lit(OUT_OF_RANGE))
    )


def with_line_checks(lines, line_col: str = "line"):
    """Add ``reason`` and ``field_index`` (both null for a well-formed line)
    and the eight report fields parsed where they parse. Callers keep the
    typed fields of a line only when its ``reason`` is null.

    The new columns come from a generator of one row per line: Spark would
    otherwise write the whole parse anew into every later filter on them.
    """
    split_lines = lines.withColumns({"line_fields": split_fields(line_col), "line_plain": F.col(line_col).rlike(PLAINLY_WELL_FORMED)})
    fields, fast = F.col("line_fields"), F.col("line_plain")
    statuses = [field_status(fields, i) for i in range(len(REPORT_FIELDS))]
    short = F.size(fields) < len(REPORT_FIELDS)
    reason = (
        F.when(fast, F.lit(None).cast("string"))
        .when(short, F.lit(TOO_FEW_FIELDS))
        .otherwise(F.coalesce(*statuses))
    )
    first_bad_index = F.coalesce(*[F.when(st.isNotNull(), F.lit(i + 1)) for i, st in enumerate(statuses)])
    field_index = F.when(fast | short, F.lit(None).cast("int")).otherwise(first_bad_index.cast("int"))
    typed = [
        F.get(fields, i).try_cast(t).alias(name)
        for i, (name, t) in enumerate(zip(REPORT_FIELDS, REPORT_FIELD_TYPES))
    ]
    checked = F.struct(reason.alias("reason"), field_index.alias("field_index"), *typed)
    return split_lines.select("*", F.inline(F.array(checked))).drop("line_fields", "line_plain")
