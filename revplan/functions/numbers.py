"""Number rules for text cells and JSON values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Variant type names that hold a JSON number.
JSON_NUMBER_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_text(text: Column | str) -> Column:
    """The number a text reads as once trimmed, NULL when it is not a decimal number."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), t.cast("double"))


def json_number(v: Column | str) -> Column:
    """A variant value as a double when it is a JSON number, else NULL."""
    c = _col(v)
    return F.when(F.schema_of_variant(c).rlike(JSON_NUMBER_TYPE_PATTERN), F.try_variant_get(c, "$", "double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.when(den != 0, num / den)
