"""Exact distributions and summary statistics computed from value counts.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module
instead counts values with partial aggregation, computes cumulative counts with a ``Series``, and
locates a quantile at the first value whose cumulative count exceeds the target rank.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from wardcast.functions.sql import array, derive, aliased_columns, string_array
from wardcast.operators.series import Series
from wardcast.session import materialize, create_small_dataframe


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to long format: ``keep_cols``, a zero-based ``feature_no`` and ``value``.

    Grouping by index is much cheaper than by name; ``resolve_feature_names`` restores the names.
    """
    values_expr = f"cast({array(features)} as array<double>)"
    return df.selectExpr(
        *keep_cols, f"posexplode({values_expr}) as (feature_no, value)"
    )


def resolve_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return derive(df, feature=f"{string_array(features)}[feature_no]").drop(
        "feature_no"
    )


def value_counts(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
    conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count the occurrences of each non-null value per feature and materialize the counts.

    The count column is ``n`` by default. Otherwise, each entry of ``conditions`` produces a column
    counting the rows that satisfy it.
    """
    conditions = conditions or {"n": "true"}
    values_df = unpivot_features(
        derive(df, conditions), features, [*group_cols, *conditions]
    ).where("value is not null")
    counts_df = values_df.groupBy(*group_cols, "feature_no", "value").agg(
        *aliased_columns({name: f"count_if({name})" for name in conditions})
    )
    return resolve_feature_names(materialize(counts_df), features)


def pad_missing_features(counts_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a zero-weight row per feature so that features with no values still get a summary."""
    zero_weights = {
        name: 0 for name in counts_df.columns if name not in ("feature", "value")
    }
    padding_rows = [
        {"feature": name, "value": 0.0, **zero_weights} for name in features
    ]
    return counts_df.unionByName(
        create_small_dataframe(
            counts_df.sparkSession, padding_rows, counts_df.schema
        ).coalesce(1)
    )


def add_cumulative_weights(
    counts_df: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str] = ("n",),
    order: Sequence[str] = ("value",),
) -> DataFrame:
    """Add the cumulative sum ``W_upto`` and group total ``W_upto_total`` for each weight W."""
    sum_exprs = {f"{weight}_upto": weight for weight in weights}
    sum_exprs |= {f"{weight}_mass": f"{weight} * value" for weight in weights}
    return Series.of(counts_df, keys, order).running("sum", sum_exprs).rows


def quantile(probability: float | Fraction, weight: str = "n") -> str:
    """Build a quantile aggregate over cumulative counts, interpolated at ``probability * (n - 1)``.

    Ranks use integer arithmetic, so a quantile that falls on an observed value equals it exactly.
    """
    numerator, denominator = (
        Fraction(probability).limit_denominator(10_000).as_integer_ratio()
    )
    scaled_rank = f"{numerator} * ({weight}_upto_total - 1)"
    lower = f"min(if({weight} > 0 and {weight}_upto * {denominator} > {scaled_rank}, value, null))"
    upper = f"min(if({weight} > 0 and ({weight}_upto - 1) * {denominator} >= {scaled_rank}, value, null))"
    fraction = f"({numerator} * (max({weight}_upto_total) - 1) % {denominator} / {denominator})"
    return f"({lower} + ({upper} - {lower}) * {fraction})"


def quantile_edges(bins: int, weight: str = "n") -> str:
    """Build an aggregate that returns the distinct edges of ``bins`` equal-frequency bins."""
    edges = array(quantile(Fraction(step, bins), weight) for step in range(bins + 1))
    return f"array_distinct(array_compact({edges}))"


def summary(weight: str = "n") -> dict[str, str]:
    """Build summary aggregates over cumulative counts, using sample std, skewness and kurtosis."""
    n = f"double(sum({weight}))"
    n_distinct = f"count_if({weight} > 0)"
    observed_value = f"if({weight} > 0, value, null)"
    deviation = f"(value - try_divide({weight}_mass_total, {weight}_upto_total))"
    m2, m3, m4 = (
        f"(sum({weight} * {' * '.join([deviation] * power)}) / {n})"
        for power in (2, 3, 4)
    )

    def guard_statistic(min_samples: int, formula: str) -> str:
        return (
            f"case when {n} < {min_samples} then null "
            f"when {n_distinct} = 1 or {m2} = 0 then 0 else {formula} end"
        )

    excess_kurtosis = f"({m4} / {m2} / {m2} - 3)"
    return {
        "n_values": f"sum({weight})",
        "n_distinct": n_distinct,
        "mean": f"if({n_distinct} = 1, min({observed_value}), try_divide(sum({weight} * value), {n}))",
        "std": guard_statistic(2, f"sqrt({m2} * {n} / ({n} - 1))"),
        "min_value": f"min({observed_value})",
        "median": quantile(0.5, weight),
        "max_value": f"max({observed_value})",
        "skew": guard_statistic(
            3, f"{m3} / {m2} / sqrt({m2}) * sqrt({n} * ({n} - 1)) / ({n} - 2)"
        ),
        "kurtosis": guard_statistic(
            4,
            f"({n} - 1) / (({n} - 2) * ({n} - 3)) * (({n} + 1) * {excess_kurtosis} + 6)",
        ),
    }


def summarise_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    statistics: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Compute the selected ``summary`` statistics and ``extra_aggs`` for each group of counts."""
    summary_aggs = summary()
    columns = aliased_columns(
        {name: summary_aggs[name] for name in statistics}, **extra_aggs
    )
    return add_cumulative_weights(counts_df, keys).groupBy(*keys).agg(*columns)


def mode_summary(weight: str = "n") -> dict[str, str]:
    """Build aggregates over value counts for the mode and its relative frequency.

    Ties go to the smallest value. A group with no values has an ``identical_fraction`` of 1.
    """
    count = f"if(value is null, 0, {weight})"
    return {
        "total_predictions": f"sum({count})",
        "unique_values": f"count_if({count} > 0)",
        "most_common_value": f"min(if({count} > 0, struct(-{weight} as rank, value), null)).value",
        "most_common_count": f"max({count})",
        "identical_fraction": f"coalesce(try_divide(max({count}), sum({count})), 1)",
    }
