"""Column expressions shared by every model and job.

Each function takes column names or Columns and returns a Column, so the
expressions stay inside Spark's code generation and compose freely.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal used for money and distance in the staged and fact tables.
MONEY = "decimal(38,9)"

# Text the surrogate key gives a null field, so that null and "" hash apart.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

# Payment type codes and their descriptions; any other code has none.
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Timestamp text of the raw CSV files and of the surrogate key.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# A trimmed field that parses as a decimal number (optional sign, digits,
# optional fraction, optional exponent).
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_integer(c: str | Column) -> Column:
    """Integer code from a double, rounded half away from zero; NaN gives null.

    A bare cast truncates, so 2.5 would give 2; rounding first gives 3.
    """
    return F.round(_col(c)).try_cast("bigint")


def cast_numeric(c: str | Column) -> Column:
    """Exact decimal(38,9) for money and distances."""
    return _col(c).cast(MONEY)


def coerce_int_codes(c: str | Column) -> Column:
    """Parse text as a number and truncate it toward zero; bad or missing gives 0.

    Goes through double, because '1.0' cast straight to a long is null.
    """
    text = F.trim(_col(c).cast("string"))
    as_double = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.coalesce(as_double.try_cast("bigint"), F.lit(0).cast("bigint"))


def is_number_text(c: str | Column) -> Column:
    """True when the trimmed text is a finite decimal number."""
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def cast_timestamp(c: str | Column) -> Column:
    """Wall-clock timestamp (no time zone) from a timestamp or its text."""
    return _col(c).cast("timestamp_ntz")


def parse_timestamp(c: str | Column) -> Column:
    """Wall-clock timestamp from 'YYYY-MM-DD HH:MM:SS' text; invalid text gives null.

    The session's time zone plays no part, so no hour is lost or moved by daylight saving.
    """
    col = _col(c)
    return F.when(col.rlike(TIMESTAMP_PATTERN), col.try_cast("timestamp_ntz"))


def is_valid_timestamp_text(c: str | Column) -> Column:
    """True when the text has the timestamp shape and names a real instant."""
    return parse_timestamp(c).isNotNull()


def payment_description(c: str | Column) -> Column:
    """Description of a payment code; codes outside 1..6 and null give null."""
    col = _col(c)
    expr = None
    for code, text in PAYMENT_DESCRIPTIONS.items():
        expr = F.when(col == code, text) if expr is None else expr.when(col == code, text)
    return expr


def surrogate_key(*fields: str | Column) -> Column:
    """Hex MD5 of the fields as text joined by '-', nulls replaced by a marker."""
    parts = [F.coalesce(_col(f).cast("string"), F.lit(NULL_KEY_TEXT)) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def trip_key(vendor: str | Column, pickup: str | Column) -> Column:
    """Trip id: MD5 of '<vendor as integer>-<pickup YYYY-MM-DD HH:MM:SS>+00'."""
    vendor_text = cast_integer(vendor).cast("string")
    pickup_text = F.concat(cast_timestamp(pickup).cast("string").substr(1, 19), F.lit("+00"))
    return surrogate_key(vendor_text, pickup_text)


def month_bucket(c: str | Column) -> Column:
    """First instant of the timestamp's calendar month, as a wall-clock timestamp.

    Goes through date so that no session time zone is ever applied.
    """
    return F.trunc(_col(c).cast("date"), "month").cast("timestamp_ntz")


def rename_service_zone(c: str | Column) -> Column:
    """Green service-zone naming: every 'Boro' becomes 'Green'."""
    return F.replace(_col(c), F.lit("Boro"), F.lit("Green"))


def is_missing(c: str | Column, dtype: str) -> Column:
    """Null, or NaN in a floating column."""
    col = _col(c)
    if dtype in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()
