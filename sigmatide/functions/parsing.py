"""Strict parsers for raw feed text. Malformed input yields null instead of an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigmatide.functions.numeric import as_column, finite_or_null

# A cast alone would also accept "5f", "NaN", hexadecimal floats and dates without a day.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_number(text: Column | str) -> Column:
    """Parse a finite ASCII decimal with optional sign, exponent and surrounding spaces."""
    return finite_or_null(
        F.regexp_extract(F.trim(text), DECIMAL_PATTERN, 0).try_cast("double")
    )


def parse_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-mm-dd`` date from the start of the text, ignoring any trailing time."""
    return F.regexp_extract(F.trim(text), ISO_DATE_PATTERN, 0).try_cast("date")


def parse_ticker(symbol: Column | str) -> Column:
    """Trim and upper-case a raw ticker symbol; null if the result is empty."""
    return F.nullif(F.upper(F.trim(symbol)), F.lit(""))


def is_single_json_value(text: Column | str) -> Column:
    """Return true if the text is a single complete JSON value.

    ``from_json`` accepts truncated documents and trailing text. When wrapped in an array with a sentinel element
    appended, only a complete value with no trailing text yields an array of length two.
    """
    return F.json_array_length(
        F.concat(F.lit("["), as_column(text), F.lit(",0]"))
    ).eqNullSafe(2)
