"""Missing value imputation using exact medians."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardcast.functions.sql import derive, aliased_columns, number, text
from wardcast.operators.distributions import summarise_counts, value_counts
from wardcast.operators.keyed import lookup
from wardcast.operators.series import UNBOUNDED_FRAME, Series
from wardcast.session import run_concurrently


def missing_flag(column: str) -> str:
    return f"{column}_is_missing"


def median_name(column: str) -> str:
    return f"{column}_median"


def array_median(array_expr: str) -> str:
    """Build SQL for the interpolated median of an array's non-null values (null if it has none)."""
    lower = "get(s, int((size(s) - 1) div 2))"
    upper = "get(s, int(size(s) div 2))"
    median_expr = f"if({lower} = {upper}, {lower}, 0.5d * {lower} + 0.5d * {upper})"
    return f"transform(array(sort_array(array_compact({array_expr}))), s -> {median_expr})[0]"


def _window_median(series: Series, column: str) -> str:
    return f"percentile({column}, 0.5d) over ({series.window} {UNBOUNDED_FRAME})"


def _compute_medians_from_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute medians for groups too large for one task. Groups with no values are omitted."""
    medians_df = summarise_counts(
        value_counts(df, columns, keys), [*keys, "feature"], ["median"]
    )
    pivot_exprs = {
        median_name(name): f"max(if(feature = {text(name)}, median, null))"
        for name in columns
    }
    return medians_df.groupBy(*keys).agg(*aliased_columns(pivot_exprs))


def fill_with_group_medians(
    series: Series,
    columns: Sequence[str],
    pre_fill_exprs: Mapping[str, str] | None = None,
) -> Series:
    """Fill nulls in each column with the group median, or 0 if the group's values are all null.

    Regular-sized groups compute medians over the same window as lags and leads, avoiding an extra
    shuffle. ``pre_fill_exprs`` defines additional columns that are evaluated before imputation.
    """
    if not columns:
        return series
    extra_exprs = pre_fill_exprs or {}

    def fill_by_window(df: DataFrame) -> DataFrame:
        fill_exprs = {
            name: f"coalesce({name}, {_window_median(series, name)}, 0)"
            for name in columns
        }
        return derive(df, fill_exprs, **extra_exprs)

    def fill_by_join(df: DataFrame) -> DataFrame:
        joined_df = series.attach(
            df, _compute_medians_from_counts(df, series.keys, columns), series.keys
        )
        fill_exprs = {
            name: f"coalesce({name}, {median_name(name)}, 0)" for name in columns
        }
        return derive(joined_df, fill_exprs, **extra_exprs).drop(
            *map(median_name, columns)
        )

    return series.apply(fill_by_window, fill_by_join)


def fill_with_median_columns(
    series: Series,
    columns: Sequence[str],
    pre_fill_exprs: Mapping[str, str] | None = None,
) -> Series:
    """Fill nulls like ``fill_with_group_medians``, using precomputed ``COLUMN_median`` columns."""
    fill_exprs = {name: f"coalesce({name}, {median_name(name)}, 0)" for name in columns}
    imputed = series.derive({**fill_exprs, **(pre_fill_exprs or {})})
    return imputed.apply(lambda df: df.drop(*map(median_name, columns)))


def compute_group_medians(series: Series, columns: Sequence[str]) -> DataFrame:
    """Return one row per group with ``COLUMN_median``, or 0 if the group's values are all null."""
    windowed_df = series.ordinary.select(
        *series.keys,
        *aliased_columns(
            {median_name(name): _window_median(series, name) for name in columns}
        ),
        *aliased_columns(
            place=f"count(1) over ({series.window} rows unbounded preceding)"
        ),
    )
    medians_df = windowed_df.where("place = 1").drop("place")
    if series.oversized is not None:
        oversized_keys_df = series.oversized.select(*series.keys).distinct()
        oversized_medians_df = _compute_medians_from_counts(
            series.oversized, series.keys, columns
        )
        medians_df = medians_df.unionByName(
            lookup(oversized_keys_df, oversized_medians_df, series.keys, "left")
        )
    return medians_df.fillna(0.0, [median_name(name) for name in columns])


def compute_overall_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's median in the order of ``columns``, skipping all-null columns."""
    medians = dict(
        summarise_counts(value_counts(df, columns), ["feature"], ["median"]).collect()
    )
    return {name: medians[name] for name in columns if name in medians}


def fill_with_fitted_medians(
    df: DataFrame,
    medians_df: DataFrame,
    keys: Sequence[str],
    fallbacks: Mapping[str, float],
) -> DataFrame:
    """Fill nulls with medians fitted by ``compute_group_medians``; unseen groups use ``fallbacks``.

    Adds ``n_filled``, the number of values imputed in each row.
    """
    fill_exprs = {
        name: f"coalesce({name}, {median_name(name)}, {number(fallback)})"
        for name, fallback in fallbacks.items()
    }
    n_filled = " + ".join(f"int({name} is null)" for name in fallbacks)
    joined_df = lookup(df, medians_df, keys, "left")
    return derive(joined_df, fill_exprs, n_filled=n_filled).drop(
        *map(median_name, fallbacks)
    )


@dataclass(frozen=True)
class MedianImputer:
    """Imputes training medians and adds missing indicators for columns with nulls in training.

    Columns that are entirely null in the training data are excluded from ``features``.
    """

    medians: dict[str, float]
    flagged: list[str]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "MedianImputer":
        has_nulls_df = df.agg(
            *aliased_columns({name: f"any({name} is null)" for name in columns})
        )
        medians, has_nulls = run_concurrently(
            df.sparkSession,
            lambda: compute_overall_medians(df, columns),
            has_nulls_df.first,
        )
        return cls(medians, [name for name in medians if has_nulls[name]])

    @property
    def features(self) -> list[str]:
        return [*self.medians, *map(missing_flag, self.flagged)]

    def transform(self, df: DataFrame) -> DataFrame:
        missing_flags = {
            missing_flag(name): f"double({name} is null)" for name in self.flagged
        }
        fill_exprs = {
            name: f"coalesce({name}, {number(median)})"
            for name, median in self.medians.items()
        }
        return derive(df, fill_exprs | missing_flags)
