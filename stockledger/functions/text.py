"""Text rules for item names, product names and file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_item(c: Column) -> Column:
    """Trim spaces at both ends and collapse each run of spaces to one.

    Only the space character counts: tabs, no-break spaces and case are kept.
    """
    return F.regexp_replace(F.trim(c), " +", " ")


def collapse_spaces(c: Column) -> Column:
    """Collapse each run of spaces to one space, without trimming."""
    return F.regexp_replace(c, " +", " ")


def first_token(c: Column) -> Column:
    """Everything before the first space; the whole text without a space,
    and the empty string when the text starts with a space."""
    return F.substring_index(c, " ", 1)


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def blank_to_null(c: Column) -> Column:
    """Null for an empty string, the text unchanged otherwise."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def spelling_form(c: Column) -> Column:
    """Upper case with tabs and no-break spaces made spaces, space runs collapsed
    and the ends trimmed: the form under which item spellings are compared."""
    spaced = F.regexp_replace(F.upper(c), r"[\t\u00a0]", " ")
    return F.trim(F.regexp_replace(spaced, " +", " "))
