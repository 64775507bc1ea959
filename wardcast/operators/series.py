"""Skew-tolerant window functions over ordered groups.

A standard window sends each group to one task. ``Series`` counts the rows per group first and uses
a standard window for ordinary-sized groups. Oversized groups are range-partitioned across tasks:
running aggregates carry over from one range to the next, while lags, leads and rolling frames read
rows replicated across the boundaries. Both paths produce the same results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions.sql import derive, aliased_columns
from wardcast.operators.keyed import lookup
from wardcast.session import materialize, get_shuffle_partitions, create_small_dataframe

MAX_GROUP_ROWS_SETTING = "spark.wardcast.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Maximum number of oversized group keys to broadcast. Above this, all groups are range-partitioned.
MAX_LISTED_GROUPS = 10_000

_CUMULATIVE_FRAME = "rows between unbounded preceding and current row"
_PRECEDING_FRAME = "rows between unbounded preceding and 1 preceding"
UNBOUNDED_FRAME = "rows between unbounded preceding and unbounded following"

# SQL templates that merge the carry-over from earlier ranges with a range's own running value.
_CARRY_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
}

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BoundedWindowFunction:
    """A window function that looks at most ``before`` rows back and ``after`` rows ahead."""

    call: str
    before: int = 0
    after: int = 0
    frame: str = ""

    def over(self, window: str) -> str:
        return f"{self.call} over ({window} {self.frame})"


def lag(value: str, offset: int = 1) -> BoundedWindowFunction:
    return BoundedWindowFunction(f"lag({value}, {offset})", before=offset)


def lead(value: str, offset: int = 1) -> BoundedWindowFunction:
    return BoundedWindowFunction(f"lead({value}, {offset})", after=offset)


def trailing(aggregate: str, value: str, window_size: int) -> BoundedWindowFunction:
    """Build a rolling aggregate over up to ``window_size`` rows ending at the current row."""
    frame = f"rows between {window_size - 1} preceding and current row"
    return BoundedWindowFunction(
        f"{aggregate}({value})", before=window_size - 1, frame=frame
    )


def build_window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"partition by {', '.join(keys)} order by {', '.join(order)}"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], sizing_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None, bool]:
    """Return (ordinary rows, oversized rows or None, whether oversized keys can be broadcast)."""
    spark = df.sparkSession
    group_sizes = (df if sizing_df is None else sizing_df).groupBy(*keys).count()
    skewed_keys = group_sizes.where(f"count > {get_max_group_rows(spark)}").drop(
        "count"
    )
    key_rows = skewed_keys.orderBy(*keys).take(MAX_LISTED_GROUPS + 1)
    if not key_rows:
        return df, None, True
    if len(key_rows) > MAX_LISTED_GROUPS:
        return df.limit(0), df, False
    keys_df = F.broadcast(
        create_small_dataframe(
            spark, [row.asDict() for row in key_rows], skewed_keys.schema
        )
    )
    return (
        lookup(df, keys_df, keys, "left_anti"),
        lookup(df, keys_df, keys, "left_semi"),
        True,
    )


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``keys`` and ordered by ``order``, which must be unique within a group."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    oversized: DataFrame | None = None
    few_oversized: bool = True
    is_numbered: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sizing_df: DataFrame | None = None,
    ) -> "Series":
        """Build a ``Series`` from ``df``, range-partitioning any oversized groups.

        If ``df`` is expensive to compute, pass ``sizing_df`` to count group sizes on instead. Its
        groups must be at least as large as those in ``df``.
        """
        spark = df.sparkSession
        keys = tuple(keys)
        order = tuple(order)
        ordinary, oversized, few_oversized = split_by_group_size(df, keys, sizing_df)
        if oversized is None:
            return cls(keys, order, ordinary)
        partitioned = oversized.repartitionByRange(
            get_shuffle_partitions(spark), *keys, *order
        )
        # Range boundaries are non-deterministic, so materialize before anything depends on them.
        materialized = materialize(derive(partitioned, _range="spark_partition_id()"))
        return cls(keys, order, ordinary, materialized, few_oversized)

    @property
    def rows(self) -> DataFrame:
        if self.oversized is None:
            return self.ordinary
        return self.ordinary.unionByName(self.oversized.drop("_range"))

    @property
    def window(self) -> str:
        """The standard window spec, safe to use on ordinary-sized groups."""
        return build_window_spec(self.keys, self.order)

    def attach(
        self, oversized: DataFrame, summary: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Left-join a ``summary`` with one row per oversized group, or per group and range."""
        summary = F.broadcast(summary) if self.few_oversized else summary
        return lookup(oversized, summary, on, "left")

    def apply(
        self, on_ordinary: Transform, on_oversized: Transform | None = None
    ) -> "Series":
        """Transform the ordinary and oversized groups.

        If ``on_oversized`` is omitted, ``on_ordinary`` is applied to both and must be row-wise.
        """
        oversized = self.oversized
        if oversized is not None:
            oversized = (on_oversized or on_ordinary)(oversized)
        return replace(self, ordinary=on_ordinary(self.ordinary), oversized=oversized)

    def where(self, condition: str) -> "Series":
        return replace(self.apply(lambda df: df.where(condition)), is_numbered=False)

    def derive(self, columns: Mapping[str, str]) -> "Series":
        return self.apply(lambda df: derive(df, columns))

    def running(self, aggregate: str, values: Mapping[str, str]) -> "Series":
        """Add a running 'sum' or 'max' of each value, and the group aggregate as ``NAME_total``."""

        def build_window_exprs(
            window: str, exprs: Mapping[str, str], frame: str, suffix: str
        ) -> dict:
            columns = {}
            for name, value in exprs.items():
                columns[name + suffix] = f"{aggregate}({value}) over ({window} {frame})"
                columns[f"{name}_total"] = (
                    f"{aggregate}({value}) over ({window} {UNBOUNDED_FRAME})"
                )
            return columns

        def compute_by_range(df: DataFrame) -> DataFrame:
            range_keys = (*self.keys, "_range")
            agg_exprs = {
                name: f"{aggregate}({value})" for name, value in values.items()
            }
            carry_window = build_window_spec(self.keys, ["_range"])
            carry_df = derive(
                df.groupBy(*range_keys).agg(*aliased_columns(agg_exprs)),
                build_window_exprs(
                    carry_window,
                    {name: name for name in values},
                    _PRECEDING_FRAME,
                    "_carry",
                ),
            )
            over_clause = f"over ({build_window_spec(range_keys, self.order)} {_CUMULATIVE_FRAME})"
            df = df.repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
            df = derive(
                df, {name: f"{expr} {over_clause}" for name, expr in agg_exprs.items()}
            )
            combined = derive(
                self.attach(df, carry_df.drop(*values), range_keys),
                {
                    name: _CARRY_MERGE_TEMPLATES[aggregate].format(
                        f"{name}_carry", name
                    )
                    for name in values
                },
            )
            return combined.drop(*(f"{name}_carry" for name in values))

        window_exprs = build_window_exprs(self.window, values, _CUMULATIVE_FRAME, "")
        return self.apply(lambda df: derive(df, window_exprs), compute_by_range)

    def numbered(self) -> "Series":
        """Add the 1-based row number per group (``position``) and group size (``position_total``)."""
        return replace(self.running("sum", {"position": "1"}), is_numbered=True)

    def nearby(self, columns: Mapping[str, BoundedWindowFunction]) -> "Series":
        """Add lags, leads and rolling aggregates."""
        if not columns:
            return self

        def build_window_exprs(window: str) -> dict[str, str]:
            return {name: function.over(window) for name, function in columns.items()}

        def compute_by_block(df: DataFrame) -> DataFrame:
            if self.is_numbered:
                numbered_df = derive(df, _place="position")
            else:
                numbered_df = self.running("sum", {"_place": "1"}).oversized
            before = max(function.before for function in columns.values())
            after = max(function.after for function in columns.values())
            # Many small blocks hash evenly across tasks. Each is at least as large as its overlap.
            block_size = max(
                get_max_group_rows(self.ordinary.sparkSession) // 8, before + after, 1
            )
            block_ids = f"sequence((_place - {after}) div {block_size}, (_place + {before}) div {block_size})"
            replicated = derive(numbered_df, _block=f"explode({block_ids})")
            windowed = derive(
                replicated,
                build_window_exprs(
                    build_window_spec((*self.keys, "_block"), ["_place"])
                ),
            )
            deduplicated = windowed.where(f"_block = _place div {block_size}")
            return deduplicated.drop("_place", "_place_total", "_block")

        return self.apply(
            lambda df: derive(df, build_window_exprs(self.window)), compute_by_block
        )
