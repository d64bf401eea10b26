"""Parsing of printed measure cells and exact decimal rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockledger.schema import MONEY

# A printed decimal number: optional sign, digits, optional point and digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Wide exact type for the operands of a rounded division; leaves 14 places in the quotient.
_OPERAND = "decimal(24,4)"


# White space stripped from both ends of a measure cell: space, tab, line breaks,
# vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def trim_white(c: Column) -> Column:
    """Strip white space from both ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_dash_or_null(c: Column) -> Column:
    return c.isNull() | (c == "-")


def is_decimal_text(c: Column) -> Column:
    """True when the trimmed cell is a printed decimal number."""
    return F.coalesce(trim_white(c).rlike(DECIMAL_TEXT), F.lit(False))


def known_quantity(c: Column) -> Column:
    """A quantity cell as an int, truncated toward zero; null when it is not a number or too large."""
    # The digits before the point are the value truncated toward zero.
    return F.when(is_decimal_text(c), F.substring_index(trim_white(c), ".", 1).try_cast("int"))


def parse_quantity(c: Column) -> Column:
    """A quantity cell as an int: its integer part, truncated toward zero.

    Null, '-', anything that is not a decimal number and numbers too large for an int give 0.
    """
    return F.coalesce(known_quantity(c), F.lit(0))


def exact_number(c: Column) -> Column:
    """The trimmed cell as a wide exact decimal, null when it is not a number."""
    return F.when(is_decimal_text(c), trim_white(c).try_cast("decimal(38,18)"))


def known_value(c: Column) -> Column:
    """A value cell as decimal(18,2), halves rounded away from zero; null when it is not a number or too large."""
    return F.round(exact_number(c), 2).try_cast(MONEY)


def parse_value(c: Column) -> Column:
    """A value cell as decimal(18,2): rounded to cents, halves away from zero.

    Null, '-', anything that is not a decimal number and numbers too large for the type give 0.
    """
    return F.coalesce(known_value(c), F.lit(0).cast(MONEY))


def exact_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a decimal with 14 places; null when ``den`` is 0 or null."""
    return F.try_divide(num.cast(_OPERAND), den.cast(_OPERAND))


def div_round(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` computed in exact decimals and rounded half away from zero.

    Null when ``den`` is 0 or null. The result is a double.
    """
    return F.round(exact_ratio(num, den), places).cast("double")


def div_round_whole(num: Column, den: Column) -> Column:
    """``num / den`` for whole numbers of up to 30 digits, rounded to 2 places half away from zero.

    Whole-number division of the doubled hundredfold keeps the rounding exact however
    large the sums are. Null when ``den`` is 0 or null. The result is a double.
    """
    top, below = F.abs(num).cast("decimal(30,0)") * F.lit(200).cast("decimal(3,0)"), F.abs(den).cast("decimal(30,0)")
    hundredths = F.call_function("div", top + below, F.nullif(below * F.lit(2).cast("decimal(1,0)"), F.lit(0)))
    return F.signum(num.cast("double")) * F.signum(den.cast("double")) * hundredths / 100


def round_money(c: Column, places: int = 2) -> Column:
    """An exact decimal sum rounded half away from zero, as a double."""
    return F.round(c, places).cast("double")


def widen(c: str) -> Column:
    """An int quantity as a long, before arithmetic that could overflow."""
    return F.col(c).cast("long")


def cents(c: str) -> Column:
    """A value column in whole cents."""
    return (F.col(c) * 100).cast("decimal(22,0)")


def sum_of_ratios(num: Column, den: Column) -> Column:
    """The sum of ``num / den`` over a group of rows, for whole numbers, with 17 places.

    Whole parts and remainders are summed apart, so large sums keep all their places.
    Rows whose ``den`` is 0 or null are left out.
    """
    den = F.nullif(den.cast("decimal(19,0)"), F.lit(0))
    rest = (num % den).cast("decimal(19,0)")
    whole = F.coalesce(F.sum(((num - rest) / den).cast("decimal(28,0)")), F.lit(0)).cast("decimal(20,0)")
    return whole + F.coalesce(F.sum(rest / den), F.lit(0)).cast("decimal(38,19)")


def round_ratio(c: Column, places: int = 2) -> Column:
    """A long decimal rounded half away from zero, as a double.

    A half that the cut-off last places left a hair short of a half still counts as one.
    """
    return F.round(F.round(c, places + 8), places).cast("double")
