"""Exact expanding-window quantiles for many cutoff dates.

Replicating the values for every cutoff would multiply the row count by the number of dates.
Instead, each group's values are split once into equal-sized ranges. Counts by range and day
identify the range containing a target rank at each cutoff, and only that range is searched.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wardcast.functions.sql import derive, aliased_columns, number
from wardcast.operators.distributions import quantile
from wardcast.operators.series import Series, build_window_spec
from wardcast.session import materialize

N_RANGES = 128


def expanding_quantiles(
    values_df: DataFrame,
    cutoffs_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return ``keys``, ``cutoff``, ``n_past`` and the named quantiles up to each cutoff, inclusive.

    ``values_df`` has ``keys``, ``day`` and ``value``. ``cutoffs_df`` has ``keys`` and ``day`` and
    must be unique on them. Cutoffs with no values are omitted.
    """
    order = ["value", "day"]
    range_keys = [*keys, "range_no"]
    counts_df = materialize(
        values_df.groupBy(*keys, *order).agg(*aliased_columns(n="count(1)"))
    )
    numbered_df = Series.of(counts_df, keys, order).numbered().rows
    range_expr = f"int((position - 1) * {N_RANGES} div position_total) as range_no"
    binned_df = materialize(numbered_df.selectExpr(*counts_df.columns, range_expr))

    cutoff_ranges_df = derive(
        cutoffs_df, range_no=f"explode(sequence(0, {N_RANGES - 1}))"
    )
    range_counts_df = binned_df.groupBy(*range_keys, "day").agg(
        *aliased_columns(n="sum(n)")
    )
    range_counts_df = derive(
        range_counts_df.unionByName(cutoff_ranges_df, allowMissingColumns=True),
        n_inside=f"sum(n) over ({build_window_spec(range_keys, ['day'])})",
    )
    rank_bounds_df = range_counts_df.where("n is null and n_inside > 0").selectExpr(
        *range_keys,
        "day as cutoff",
        "n_inside",
        f"sum(n_inside) over ({build_window_spec([*keys, 'day'], ['range_no'])}) - n_inside as n_below",
        f"sum(n_inside) over (partition by {', '.join(keys)}, day) as n_past",
    )
    covers_target_rank = " or ".join(
        f"{number(probability)} * (n_past - 1) between n_below - 1 and n_below + n_inside"
        for probability in probabilities.values()
    )
    candidates_df = materialize(
        binned_df.join(rank_bounds_df.where(covers_target_rank), range_keys).where(
            "day <= cutoff"
        )
    )
    cumulative_df = (
        Series.of(candidates_df, [*range_keys, "cutoff"], order)
        .running("sum", {"n_upto": "n"})
        .rows
    )
    ranked_df = derive(cumulative_df, n_upto="n_below + n_upto", n_upto_total="n_past")
    quantiles = {
        name: quantile(probability) for name, probability in probabilities.items()
    }
    return ranked_df.groupBy(*keys, "cutoff", "n_past").agg(*aliased_columns(quantiles))
