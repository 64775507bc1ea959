"""Strict parsing of string columns into numbers and dates.

A value is blank, well-formed or malformed. Spark's casts are too lenient to tell the last two
apart (they accept ``12d``, ``NaN`` and ``2024-7``), so the format is validated before casting.
"""

from collections.abc import Sequence

# Number and date formats used by the source.
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:T00:00:00\.000)?\z"


def is_blank(column: str) -> str:
    """Check if the value is null, empty or only spaces."""
    return f"(coalesce(trim({column}), '') = '')"


def only_digits(columns: Sequence[str]) -> str:
    """Check if the columns contain only digits and decimal points, as in nearly all rows."""
    concat_args = ", ".join(["''", *columns])
    return f"(not concat_ws({concat_args}) rlike '[^0-9.]')"


def parse_number(column: str, is_digits_only: str = "false") -> str:
    """Parse a well-formed, finite number as a double; return null otherwise.

    The cast is already strict for digits and decimal points, so passing a row-level
    ``only_digits`` check as ``is_digits_only`` skips the per-column regex for those rows.
    """
    validated = (
        f"if({is_digits_only} or {column} rlike r'{NUMBER_PATTERN}', {column}, null)"
    )
    value = f"try_cast({validated} as double)"
    # Modulo infinity preserves finite values and turns overflows into NaN without parsing twice.
    return nan_to_null(f"{value} % double('inf')")


def parse_date(column: str) -> str:
    """Parse a well-formed, valid calendar date; return null otherwise."""
    return f"try_cast(if({column} rlike r'{DATE_PATTERN}', substring({column}, 1, 10), null) as date)"


def is_malformed_date(column: str) -> str:
    return f"(not {is_blank(column)} and {parse_date(column)} is null)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null. NaN means missing here, but Spark sorts it above every number."""
    return f"nanvl({value}, double(null))"
