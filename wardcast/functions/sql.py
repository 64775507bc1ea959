"""Helpers for building Spark SQL literals, expressions and aliased columns."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text(value: str) -> str:
    """Return a string literal, escaping dollar signs so Spark does not substitute ``${...}``."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so it is parsed as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Return a full-precision double literal; Spark would parse a bare ``0.1`` as a decimal."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def day(value: date) -> str:
    return f"date'{value.isoformat()}'"


def instant(value: datetime) -> str:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return f"timestamp'{(value if value.tzinfo else value.replace(tzinfo=UTC)).isoformat()}'"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def string_array(values: Iterable[str]) -> str:
    return f"cast({array(map(text, values))} as array<string>)"


def double_array(values: Iterable[float]) -> str:
    return f"cast({array(map(number, values))} as array<double>)"


def struct(fields: Mapping[str, str] | None = None, /, **extra_fields: str) -> str:
    pairs = (
        f"{text(name)}, {expr}"
        for name, expr in {**(fields or {}), **extra_fields}.items()
    )
    return f"named_struct({', '.join(pairs)})"


def map_lookup(key: str, entries: Mapping[object, str]) -> str:
    """Build a lookup of ``key`` in a map of SQL expressions; missing keys evaluate to null."""
    pairs = ", ".join(
        f"{key_expr}, {value_expr}" for key_expr, value_expr in entries.items()
    )
    return f"try_element_at(map({pairs}), {key})" if entries else "null"


def balanced_sum(terms: list[str]) -> str:
    """Sum terms as a balanced expression tree; long chains are slow for Spark to analyse."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"


def labels_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true, preserving input order."""
    candidates = array(
        f"if({expr}, {text(label)}, null)" for label, expr in conditions.items()
    )
    return f"array_compact(cast({candidates} as array<string>))"


def aliased_columns(
    columns: Mapping[str, str] | None = None, /, **extra_columns: str
) -> list[Column]:
    """Convert a mapping of names to SQL expressions into columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{expr} as `{name}`")
        for name, expr in {**(columns or {}), **extra_columns}.items()
    ]


def derive(
    df: DataFrame, columns: Mapping[str, str] | None = None, /, **extra_columns: str
) -> DataFrame:
    """Add or replace columns from a mapping of names to SQL expressions."""
    exprs = {**(columns or {}), **extra_columns}
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})
