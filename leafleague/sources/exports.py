"""Parsing and validation of the auction centres' CSV export lines.

Spark's CSV reader silently repairs malformed quoting. Here each line must conform exactly to
RFC 4180 and the declared schema, or it is rejected with a reason. Lines are parsed independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    isnull,
    lit,
    regexp_extract_all,
    split,
    when,
)

from leafleague.sources.schemas import SALE_COLUMNS

_HEADER_PREFIX = "season,"
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(SALE_COLUMNS) - 1}}}\z"
)
_AMOUNT_COLUMNS = ("total_weight", "sale_value")

# Validation rules for non-null fields, as (reason, field, pattern). The first failure is reported.
_FIELD_CHECKS = [
    ("bad_integer", "season", r"\A[0-9]{1,9}\z"),
    ("bad_integer", "sale_no", r"\A[0-9]{1,9}\z"),
    ("bad_year", "fin_year", r"\A[0-9]{4}"),
    ("bad_amount", "total_weight", r"\A-?[0-9]{1,15}(?:\.[0-9]{1,3})?\z"),
    ("bad_amount", "sale_value", r"\A-?[0-9]{1,15}(?:\.[0-9]{1,2})?\z"),
]


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's `outcome`, the `reason` if it is rejected, and its typed fields if accepted.

    The outcome is `accepted`, `rejected`, or `skipped` for blank lines and header rows. Whitespace
    is not trimmed, and empty fields become null.
    """
    line = col("raw_line")
    # The explode stops Catalyst from inlining the split expression into every filter on the fields.
    split_df = lines_df.withColumn("fields", explode_outer(array(_split_fields(line))))
    fields_df = split_df.selectExpr(
        *lines_df.columns,
        "fields IS NULL AS malformed",
        *(
            f"{_field_text_sql(index, name)} AS {name}"
            for index, name in enumerate(SALE_COLUMNS)
        ),
    )

    is_skipped = line.isNull() | (line == "") | line.startswith(_HEADER_PREFIX)
    reason = when(is_skipped, None).when(col("malformed"), "malformed")
    for reason_code, name, pattern in _FIELD_CHECKS:
        reason = reason.when(~col(name).rlike(pattern), reason_code)
    outcome = (
        when(is_skipped, "skipped")
        .when(isnull("reason"), "accepted")
        .otherwise("rejected")
    )

    cast_exprs = (
        f"if(outcome = 'accepted', try_cast({name} AS {data_type}), NULL) AS {name}"
        for name, data_type in SALE_COLUMNS.items()
    )
    validated_df = fields_df.withColumn("reason", reason).withColumn("outcome", outcome)
    return validated_df.selectExpr(*lines_df.columns, "outcome", "reason", *cast_exprs)


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the record is malformed."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))
    return when(line.rlike(_RECORD_PATTERN), fields)


def _field_text_sql(index: int, name: str) -> str:
    field = f"fields[{index}]"
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    text = f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')"""
    return f"replace({text}, ',')" if name in _AMOUNT_COLUMNS else text
