"""Date parsing that fails loudly on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def parse_iso_date(c: Column) -> Column:
    """Parse ``YYYY-MM-DD`` text (surrounding white space allowed) into a date.

    Any other text, or an impossible calendar day, raises at run time:
    ``raise_error`` for the shape and ANSI ``to_date`` for the calendar.
    """
    text = F.trim(c)
    checked = (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(text.rlike(ISO_DATE), text)
        .otherwise(F.raise_error(F.concat(F.lit("not an ISO date: "), c)).cast("string"))
    )
    return F.to_date(checked, "yyyy-MM-dd")


def to_calendar_date(c: Column, data_type: DataType) -> Column:
    """Calendar day of a date, a timestamp (time dropped) or ISO text."""
    if isinstance(data_type, DateType):
        return c
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return F.to_date(c)
    if isinstance(data_type, StringType):
        return parse_iso_date(c)
    raise TypeError(f"cannot read a date from {data_type.simpleString()}")


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from parts that may be text; parts are trimmed and cast
    to integers, and an impossible date fails the job (ANSI ``make_date``)."""
    def part(c: Column) -> Column:
        return F.trim(c.cast("string")).cast("int")
    return F.make_date(part(year), part(month), part(day))
