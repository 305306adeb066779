"""Date expressions that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    trunc,
    unix_seconds,
    when,
)

from lotwise.functions.numbers import as_column

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is malformed or invalid.

    A plain cast would parse ``2021-06`` as June 1.
    """
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(date: Column | str) -> Column:
    return trunc(date, "month")


def quarter_start(date: Column | str) -> Column:
    return trunc(date, "quarter")


def quarter_label(year: Column | str, quarter: Column | str) -> Column:
    """Format a year and quarter as a label such as ``2023-Q1``."""
    return format_string("%d-Q%d", year, quarter)
