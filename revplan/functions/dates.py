"""Date parsing rules for delivered text dates.

Feeds send dates as text. A text date is valid when, trimmed, it is ISO
``yyyy-mm-dd`` naming a real calendar day, optionally followed by ``T`` and a
time of day; its value is that day. Everything here is a Column expression, so
parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO day, optionally followed by "T" and a time of day with seconds, fraction and zone as far as given.
ISO_DATE_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                    r"(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text: Column | str) -> Column:
    """Lenient parse: the date of a valid text, NULL for NULL or invalid text."""
    t = F.trim(_col(text))
    return F.when(
        t.rlike(ISO_DATE_PATTERN),
        F.substring(t, 1, 10).try_cast("date"),
    )


def is_valid_iso_date(text: Column | str) -> Column:
    """True when the text is a valid date, False when invalid, NULL for NULL."""
    c = _col(text)
    return F.when(c.isNotNull(), parse_iso_date(c).isNotNull())


def strict_iso_date(text: Column | str, what: str) -> Column:
    """Strict parse: NULL stays NULL, an invalid non-NULL text fails the job.

    The failure is raised by the executor evaluating the row, so the whole
    check runs distributed and no row reaches the driver.
    """
    c = _col(text)
    parsed = parse_iso_date(c)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        parsed.isNotNull(), parsed
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {what}: '"), c, F.lit("'"))).cast("date")
    )


def assert_valid_iso_date(text: Column | str, what: str) -> Column:
    """A filter condition that is always true but fails the job on an invalid date.

    Used as a filter so the check runs even when the date column itself is
    pruned from the plan (for example under ``count()``).
    """
    c = _col(text)
    bad = c.isNotNull() & parse_iso_date(c).isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"invalid {what}: '"), c, F.lit("'")))).isNull()


def month_index(d: Column | str) -> Column:
    """Months since year 0: 12 * year + (month - 1)."""
    c = _col(d)
    return F.year(c) * 12 + F.month(c) - 1


def month_end_of_index(idx: Column | str) -> Column:
    """Last day of the month numbered by :func:`month_index`."""
    c = _col(idx)
    return F.last_day(F.make_date(F.floor(c / 12).cast("int"), (c % 12 + 1).cast("int"), F.lit(1)))
