"""Number and date parsing for manually entered text. Malformed values become null and never fail a job."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwatch.functions.text import WHITE_SPACE, strip

# Spark's casts are more lenient than these patterns: they accept '7d', 'NaN' and '2023-1'.
_PADDING = r"\p{IsWhite_Space}*+"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_SECONDS_PER_DAY = 86_400


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the text with all whitespace removed if it fully matches ``pattern`` (ignoring padding), else null."""
    is_match = F.regexp_like(text, F.lit(rf"^{_PADDING}{pattern}{_PADDING}\z"))
    return F.when(is_match, F.translate(text, WHITE_SPACE, ""))


def parse_number(text: Column | str) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent. A decimal comma yields null."""
    number = _extract_full_match(text, _DECIMAL).cast("double")
    # Modulo infinity leaves a finite number unchanged and turns an overflow into NaN. Unlike a comparison,
    # it references the expression only once, so the text is parsed once.
    return F.nanvl(number % float("inf"), F.lit(None))


def parse_whole_number(text: Column | str) -> Column:
    """Parse a whole number such as ``2022`` or ``2022.0`` as an int; null if fractional or out of range."""
    number = parse_number(text)
    return F.when(number == F.rint(number), number.try_cast("int"))


def parse_long(text: Column | str) -> Column:
    """Parse a whole number as a long without losing precision; null if fractional or out of range."""
    number = _extract_full_match(text, _DECIMAL).try_cast("decimal(38, 18)")
    return F.when(number == F.floor(number), number.try_cast("long"))


def parse_date(text: Column | str, other_formats: Sequence[str] = ()) -> Column:
    """Parse a date from ``yyyy-MM-dd`` with an optional ``HH:mm:ss``, falling back to ``other_formats``."""
    iso_date = F.substring(
        _extract_full_match(text, f"{_DAY}(?: {_TIME})?"), 1, 10
    ).try_cast("date")
    return F.coalesce(
        iso_date,
        *[F.try_to_date(strip(text), date_format) for date_format in other_formats],
    )


def year_in_name(name: Column | str) -> Column:
    """Extract the first year of the form ``20xx`` from a sheet or file name."""
    return F.regexp_substr(name, F.lit("20[0-9]{2}")).cast("int")


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
