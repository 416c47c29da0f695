"""Judge and parse raw lines of arrived order CSV files.

Each line is handled on its own, as built-in column expressions (regular
expressions, casts), so parsing runs inside the scan's task with no shuffle
and no Python worker.  A line is split into CSV fields (comma separator,
optional double quotes, a doubled quote inside quotes is one quote), then
every non-empty field must convert to its column's type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierlens.schema import EXTRACT_FIELDS

# One CSV field: a quoted run with doubled inner quotes, or anything up to the next comma
# that doesn't start with a quote.  Possessive, so that long fields need no stack.
FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|'
FIELD_PATTERN = rf"(?<=^|,)({FIELD})(?=,|\z)"
# A line of such fields only; text after a closing quote doesn't match.
LINE_PATTERN = rf"\A(?:{FIELD})(?:,(?:{FIELD}))*+\z"
BOM = "﻿"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^" + BOM, ""), "\r\\z", "")


def split_fields(text: Column) -> Column:
    """CSV fields of a line as an array of unquoted strings."""
    raw = F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def convert(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, converts) for one field; empty text is NULL and always converts."""
    value = F.nullif(raw, F.lit(""))
    if isinstance(dtype, T.StringType):
        return value, F.lit(True)
    if isinstance(dtype, T.DateType):
        typed = F.when(value.rlike(DATE_PATTERN), F.try_to_date(value, "yyyy-MM-dd"))
    elif isinstance(dtype, T.ShortType):
        typed = F.when(value.rlike(INTEGER_PATTERN), value.try_cast(dtype))
    elif isinstance(dtype, T.DecimalType):
        typed = F.when(value.rlike(DECIMAL_PATTERN), value.try_cast(dtype))
    else:
        typed = value.try_cast(dtype)
    return typed, value.isNull() | typed.isNotNull()


def judge_lines(lines: DataFrame, keep_skipped: bool = False) -> DataFrame:
    """Data lines of order files with their typed fields and a verdict.

    Header lines (line 1) and empty lines are dropped, or with
    ``keep_skipped`` kept with ``is_data`` false.  ``reason`` is NULL for a
    good line, 'field_count' when the line does not have exactly 20 fields
    and 'bad_value' when a field does not convert to its type or a quoted
    field goes on after its closing quote.
    """
    text = clean_line(F.col("line"))
    is_data = (F.col("line_no") != 1) & (text != F.lit(""))
    data = lines.withColumn("is_data", is_data)
    if not keep_skipped:
        data = data.where(F.col("is_data"))
    # Generated rather than projected: Spark would copy a projected split into every filter
    # on a field or on the verdict, and so split each line dozens of times.
    data = data.withColumn("_fields", F.explode(F.array(split_fields(text))))
    typed_cols = []
    checks = []
    for i, (name, dtype) in enumerate(EXTRACT_FIELDS):
        typed, ok = convert(F.get(F.col("_fields"), i), dtype)
        typed_cols.append(typed.cast(dtype).alias(name))
        checks.append(ok)
    all_ok = checks[0]
    for c in checks[1:]:
        all_ok = all_ok & c
    n_fields = F.size("_fields")
    reason = (
        F.when(~F.col("is_data"), F.lit(None).cast("string"))
        .when(n_fields != len(EXTRACT_FIELDS), F.lit(FIELD_COUNT))
        .when(~all_ok | ~text.rlike(LINE_PATTERN), F.lit(BAD_VALUE))
        .otherwise(F.lit(None).cast("string"))
    )
    return data.select(
        "source_file",
        "line_no",
        "line",
        "file_arrived_at",
        "is_data",
        *typed_cols,
        reason.alias("reason"),
    )


def good_rows(judged: DataFrame) -> DataFrame:
    """Typed order rows of good lines, loaded at the time their file arrived."""
    return judged.where(F.col("reason").isNull()).select(
        *[name for name, _ in EXTRACT_FIELDS],
        "source_file",
        "line_no",
        F.col("file_arrived_at").alias("loaded_at"),
    )


def bad_lines(judged: DataFrame) -> DataFrame:
    """Quarantine rows: the stored line and why it failed."""
    return judged.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "line", "reason"
    )
