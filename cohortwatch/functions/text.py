"""Normalisation of manually entered text: whitespace, accents, headers and student keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
_WHITE_SPACE_CODES = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Matches an anonymised student name and captures the student's registration number.
ANONYMISED_NAME = r"(?i)^aluno[-_ ]?([0-9]+)\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return F.nullif(strip(text), F.lit(""))


def normalise_nfkd(text: Column) -> Column:
    """Apply Unicode NFKD normalisation using Spark's bundled ICU library, as Spark SQL has no built-in for it."""
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(True)
    )
    return F.when(F.octet_length(text) > F.length(text), decomposed).otherwise(text)


def collapse_spaces(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")


def fold_header(header: Column | str) -> Column:
    """Normalise a header to lowercase ASCII so that matching ignores case, accents and extra whitespace."""
    return collapse_spaces(
        F.regexp_replace(normalise_nfkd(F.lower(strip(header))), r"\P{ASCII}+", "")
    )


def normalize_code(code: Column | str) -> Column:
    """Uppercase a category code and remove accents, extra spaces and the trailing ``.0`` added by spreadsheets."""
    unaccented = F.regexp_replace(normalise_nfkd(F.upper(strip(code))), r"\p{M}+", "")
    return F.regexp_replace(collapse_spaces(unaccented), r"\.0\z", "")


def student_key(name: Column | str) -> Column:
    """Derive the panel key from a student name: ``aluno_007`` becomes ``RA-007``; other names are only trimmed."""
    return F.regexp_replace(strip(name), ANONYMISED_NAME, "RA-$1")


def one_decimal(number: Column) -> Column:
    """Format a number to one decimal place, rounding half to even."""
    return F.call_function("format_number", number, F.lit("0.0"))


def signed_one_decimal(number: Column) -> Column:
    """Format a number like ``one_decimal``, with an explicit sign. Zero gets a plus sign."""
    without_negative_zero = number + 0.0
    return F.call_function("format_number", without_negative_zero, F.lit("+0.0;-0.0"))
