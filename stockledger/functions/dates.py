"""Month and arrival-time rules. All instants are compared in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def month_name(month: Column) -> Column:
    """Full English month name, such as 'April'."""
    return F.date_format(month, "MMMM")


def month_end_micros(month: Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC on the first day of the month after any date."""
    return F.unix_date(F.add_months(F.trunc(month, "month"), 1)).cast("long") * F.lit(MICROS_PER_DAY)


def utc_month(instant: Column) -> Column:
    """The first day of the UTC calendar month that a timestamp falls in."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(instant) / MICROS_PER_DAY).cast("int")), "month")


def months_between_firsts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from one first-of-month date to another."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")


def stem_date(stem: Column) -> Column:
    """The date a file stem names when written exactly as yyyy-MM-dd, else null."""
    return F.when(
        stem.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(stem, "yyyy-MM-dd"),
    )
