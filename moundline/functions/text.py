"""Name formatting and regex matching."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def capitalize(col_name: str) -> Column:
    """Uppercase the first character and lowercase the rest: 'de la cruz' becomes 'De la cruz'."""
    return F.concat(
        F.upper(F.substring(col_name, 1, 1)), F.lower(F.substr(col_name, F.lit(2)))
    )


def format_last_first(last_name_col: str, first_name_col: str) -> Column:
    """Format a name as 'Last, First'; return null if either part is null."""
    return F.concat(capitalize(last_name_col), F.lit(", "), capitalize(first_name_col))


def matches_regex(col_name: str, pattern: str | None, *, ignore_case: bool) -> Column:
    """Check whether a regular expression matches anywhere in a column's value.

    A null or invalid pattern matches nothing. Patterns are validated up front with the JVM regex
    engine, because an invalid one would otherwise fail the whole Spark job.
    """
    if pattern is None:
        return F.lit(False)
    # Enable DOTALL so a dot matches any character, and Unicode classes to cover accented letters.
    pattern_with_flags = ("(?sUi)" if ignore_case else "(?sU)") + pattern
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(pattern_with_flags)
    except (IllegalArgumentException, Py4JJavaError):
        return F.lit(False)
    return F.col(col_name).rlike(pattern_with_flags)
