"""Model features and targets derived from each state's history.

Training and serving share one definition: a feature's name encodes how it is computed. Lags,
rolling windows and targets are row-based; see ``operators.calendar`` for date-based equivalents.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from wardcast.columns import (
    ADMISSIONS,
    HORIZONS,
    INPATIENT_USED,
    MEASURES,
    OCCUPANCY,
    UTILIZATION,
)
from wardcast.functions.sql import balanced_sum, derive
from wardcast.functions.times import utc_day
from wardcast.operators.imputation import (
    fill_with_median_columns,
    fill_with_group_medians,
    median_name,
    missing_flag,
)
from wardcast.operators.series import BoundedWindowFunction, Series, lag, lead, trailing
from wardcast.operators.splits import last_rows_split

ROW_KEY = ("row_id", "state", "date")
LAST_TARGET_DATE = "last_target_date"

CALENDAR_FEATURES = ("day_of_week", "month")

_HISTORY_FEATURE = re.compile(
    r"(?P<measure>\w+)_(?P<kind>lag|rolling_mean)_(?P<rows>[0-9]{1,9})"
)


def lag_name(measure: str, offset: int) -> str:
    return f"{measure}_lag_{offset}"


def mean_name(measure: str, window_size: int) -> str:
    return f"{measure}_rolling_mean_{window_size}"


def target_name(horizon: int) -> str:
    return f"y_target_{horizon}"


@dataclass(frozen=True)
class FeatureSpec:
    """Feature and target configuration for a training table."""

    target: str = OCCUPANCY
    horizons: tuple[int, ...] = HORIZONS
    measures: tuple[str, ...] = MEASURES
    lagged: tuple[str, ...] = (OCCUPANCY, UTILIZATION, INPATIENT_USED, *ADMISSIONS)
    lags: tuple[int, ...] = (1, 7, 14)
    rolled: tuple[str, ...] = (OCCUPANCY, UTILIZATION)
    windows: tuple[int, ...] = (7, 14, 30)

    def __post_init__(self):
        if unknown := sorted(
            {self.target, *self.lagged, *self.rolled} - set(self.measures)
        ):
            raise ValueError(f"{unknown} are not among the measures")
        if not self.horizons or min(*self.horizons, *self.lags, *self.windows, 1) < 1:
            raise ValueError(
                "Horizons, lags and windows must be positive, with a horizon at least"
            )

    @property
    def targets(self) -> list[str]:
        return [target_name(horizon) for horizon in self.horizons]

    @property
    def rows_needed(self) -> dict[str, int]:
        """Number of history rows required per measure, including the current row."""
        required_rows = dict.fromkeys(self.measures, 1)
        required_rows |= dict.fromkeys(self.lagged, max(self.lags, default=0) + 1)
        return required_rows | {
            name: max([required_rows[name], *self.windows]) for name in self.rolled
        }


@dataclass(frozen=True)
class PanelSpec:
    """Panel data layout: one time series per ``entity``, ordered by ``time`` and ``tie_breaks``.

    Set ``short`` to skip the group size check for series known to be small, such as daily data.
    Set ``has_medians`` if the rows already include ``MEASURE_median`` columns for imputation.
    """

    entity: tuple[str, ...] = ("state",)
    time: str = "date"
    tie_breaks: tuple[str, ...] = ("row_id",)
    short: bool = False
    has_medians: bool = False

    @property
    def key(self) -> tuple[str, ...]:
        return *self.tie_breaks, *self.entity, self.time

    def histories(self, df: DataFrame, columns: Iterable[str] = ()) -> Series:
        """Build a series of the key and ``columns``, dropping rows with a null entity or time."""
        has_key = " and ".join(
            f"{name} is not null" for name in (*self.entity, self.time)
        )
        valid_df = df.where(has_key).selectExpr(*self.key, *columns)
        order = (self.time, *self.tie_breaks)
        if self.short:
            return Series(self.entity, order, valid_df)
        return Series.of(valid_df, self.entity, order)

    def filled_histories(
        self,
        df: DataFrame,
        measures: Sequence[str],
        pre_fill_exprs: dict[str, str] | None = None,
    ) -> Series:
        """Build a series of ``measures``, imputing nulls with each entity's full-history median."""
        if self.has_medians:
            history = self.histories(df, [*measures, *map(median_name, measures)])
            return fill_with_median_columns(history, measures, pre_fill_exprs)
        return fill_with_group_medians(
            self.histories(df, measures), measures, pre_fill_exprs
        )

    def calendar(self, df: DataFrame) -> dict[str, str]:
        """Build calendar feature expressions from the time column, using UTC for timestamps."""
        date_expr = (
            utc_day(self.time) if (self.time, "timestamp") in df.dtypes else self.time
        )
        return dict(
            zip(CALENDAR_FEATURES, (f"weekday({date_expr})", f"month({date_expr})"))
        )


STATE_PANEL = PanelSpec()


def build_state_histories(daily_df: DataFrame, columns: Iterable[str] = ()) -> Series:
    """Build each state's time series, ordered by date with ties broken by file order."""
    return STATE_PANEL.histories(daily_df, columns)


def with_targets(history: Series, column: str, target_names: dict[int, str]) -> Series:
    """Add a lead of ``column`` for each horizon and drop rows with any null target."""
    labeled = history.nearby(
        {name: lead(column, horizon) for horizon, name in target_names.items()}
    )
    return labeled.where(
        " and ".join(f"{name} is not null" for name in target_names.values())
    )


def _rolling_features(measure: str, windows: Sequence[int]) -> tuple[dict, dict]:
    """Build expressions for partial sums over lags and the rolling features derived from them.

    Spark re-aggregates a sliding frame for every row. Summing lags is several times faster, and
    each longer window reuses the partial sums of the shorter ones. Values are centered on the
    current value, so a constant window has a standard deviation of exactly 0 at any magnitude.
    """
    partial_sums = {}
    features = {}
    sum_cols = []
    sum_sq_cols = []
    for start, size in pairwise([1, *sorted(windows)]):
        diffs = [
            f"coalesce({lag_name(measure, offset)} - {measure}, 0)"
            for offset in range(start, size)
        ]
        sum_cols.append(f"{measure}_gaps_{size}")
        sum_sq_cols.append(f"{measure}_squared_gaps_{size}")
        partial_sums[sum_cols[-1]] = balanced_sum(diffs)
        partial_sums[sum_sq_cols[-1]] = balanced_sum(
            [f"{diff} * {diff}" for diff in diffs]
        )
        total = balanced_sum(sum_cols)
        n = f"least(position, {size})"
        features[mean_name(measure, size)] = f"({measure} + {total} / {n})"
        features[f"{measure}_rolling_std_{size}"] = (
            f"sqrt(({balanced_sum(sum_sq_cols)} - {total} * {total} / {n}) / greatest({n} - 1, 1))"
        )
    if {7, 14} <= set(windows):
        mean_7, mean_14 = (features[mean_name(measure, size)] for size in (7, 14))
        features[f"{measure}_trend_7_14"] = f"{mean_7} - {mean_14}"
    return partial_sums, features


def _build_model_inputs(
    daily_df: DataFrame,
    spec: FeatureSpec,
    panel: PanelSpec,
    ahead: dict[str, BoundedWindowFunction] | None,
    fill: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Return numbered rows with the lead columns in ``ahead``, and SQL to select all features.

    Without ``ahead``, only the latest row per entity is returned.
    """
    missing_flags = {
        missing_flag(name): f"int({name} is null)" for name in spec.measures
    }
    required_lags = [(name, offset) for name in spec.lagged for offset in spec.lags]
    history_exprs, partial_sums = {
        lag_name(*pair): f"coalesce({lag_name(*pair)}, 0)" for pair in required_lags
    }, {}
    for name in spec.rolled:
        required_lags += [
            (name, offset) for offset in range(1, max(spec.windows, default=0))
        ]
        measure_sums, rolling_exprs = _rolling_features(name, spec.windows)
        history_exprs, partial_sums = (
            history_exprs | rolling_exprs,
            partial_sums | measure_sums,
        )
    lag_functions = {lag_name(*pair): lag(*pair) for pair in required_lags}
    calendar_exprs = panel.calendar(daily_df)
    calendar_exprs["is_weekend"] = f"int({calendar_exprs['day_of_week']} >= 5)"

    if fill:
        history = panel.histories(
            fill(derive(daily_df, missing_flags)), [*spec.measures, *missing_flags]
        )
    else:
        history = panel.filled_histories(daily_df, spec.measures, missing_flags)
    history = history.numbered()
    history = (
        history.nearby(lag_functions | ahead)
        if ahead
        else _compute_tail_features(history, 1, lag_functions)
    )
    feature_exprs = [
        f"{sql} as {name}" for name, sql in (history_exprs | calendar_exprs).items()
    ]
    return history.derive(partial_sums).rows, [
        *spec.measures,
        *missing_flags,
        *feature_exprs,
    ]


def _compute_tail_features(
    history: Series, last_rows: int, window_functions: dict[str, BoundedWindowFunction]
) -> Series:
    """Compute ``window_functions`` for only the last ``last_rows`` rows of a numbered history."""
    lookback = max(
        (function.before for function in window_functions.values()), default=0
    )
    tail = history.where(f"position_total - position < {last_rows + lookback}")
    return tail.nearby(window_functions).where(
        f"position_total - position < {last_rows}"
    )


def training_table(
    daily_df: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    test_rows: int | None = None,
    panel: PanelSpec = STATE_PANEL,
    fill: Callable[[DataFrame], DataFrame] | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Build a table of row keys, features, targets and last target dates in one shuffle by entity.

    Nulls are imputed with the entity's median unless ``fill`` supplies a pre-fitted imputer. Lags
    that precede an entity's first row are 0, and trailing rows that lack any target are dropped.
    If ``test_rows`` is set, a ``split`` column holds out that many of each entity's last remaining
    rows. If ``numbered`` is true, ``row_no`` gives the row number within each entity.
    """
    lead_functions = {
        target_name(horizon): lead(spec.target, horizon) for horizon in spec.horizons
    }
    lead_functions[LAST_TARGET_DATE] = lead(panel.time, max(spec.horizons))
    df, feature_exprs = _build_model_inputs(daily_df, spec, panel, lead_functions, fill)
    columns = [*panel.key, *feature_exprs, *lead_functions]
    if numbered:
        columns.append("position as row_no")
    if test_rows is not None:
        n_usable = f"position_total - {max(spec.horizons)}"
        columns.append(f"{last_rows_split(test_rows, n_usable)} as split")
    return df.where(f"{LAST_TARGET_DATE} is not null").selectExpr(*columns)


def build_latest_inputs(
    daily_df: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    panel: PanelSpec = STATE_PANEL,
) -> DataFrame:
    """Build the training table's features for each state's latest row, which has no targets yet."""
    df, feature_exprs = _build_model_inputs(daily_df, spec, panel, ahead=None)
    return df.selectExpr(*panel.key, *feature_exprs)


def get_feature_columns(training_df: DataFrame, targets: Sequence[str]) -> list[str]:
    """Return the numeric column names in schema order, excluding the row key and targets."""
    return [
        field.name
        for field in training_df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in (*ROW_KEY, *targets)
    ]


@dataclass(frozen=True)
class NamedFeatures:
    """Features parsed from their names, limited to those computable from a state's history.

    Supports measures, ``MEASURE_lag_K``, ``MEASURE_rolling_mean_W`` and the calendar features.
    """

    names: tuple[str, ...]
    measures: tuple[str, ...]
    past: dict[str, BoundedWindowFunction]

    @classmethod
    def among(cls, names: Iterable[str]) -> "NamedFeatures":
        supported_names = []
        measures = []
        window_functions = {}
        for name in dict.fromkeys(names):
            match = _HISTORY_FEATURE.fullmatch(name)
            if name in MEASURES:
                measures.append(name)
            elif match and match["measure"] in MEASURES:
                measure = match["measure"]
                n_rows = int(match["rows"])
                if match["kind"] == "rolling_mean" and n_rows == 0:
                    continue
                is_lag = match["kind"] == "lag"
                window_functions[name] = (
                    lag(measure, n_rows) if is_lag else trailing("avg", measure, n_rows)
                )
                measures.append(measure)
            elif name not in CALENDAR_FEATURES:
                continue
            supported_names.append(name)
        return cls(
            tuple(supported_names), tuple(dict.fromkeys(measures)), window_functions
        )

    @property
    def rows_needed(self) -> dict[str, int]:
        """Number of history rows required per measure, including the current row."""
        required_rows = dict.fromkeys(self.measures, 1)
        for name, function in self.past.items():
            measure = _HISTORY_FEATURE.fullmatch(name)["measure"]
            required_rows[measure] = max(required_rows[measure], function.before + 1)
        return required_rows

    def compute(
        self,
        daily_df: DataFrame,
        last_rows: int | None = None,
        panel: PanelSpec = STATE_PANEL,
    ) -> Series:
        """Compute the features for all rows, or for the last ``last_rows`` rows of each state.

        With ``last_rows``, ``position`` and ``position_total`` give the row number and row count
        per state, and lags and rolling windows are computed only on the tail of the history.
        """
        history = panel.filled_histories(daily_df, self.measures)
        if last_rows is None:
            history = history.nearby(self.past)
        else:
            history = _compute_tail_features(history.numbered(), last_rows, self.past)
        zero_fill_exprs = {name: f"coalesce({name}, 0)" for name in self.past}
        return history.derive(zero_fill_exprs | panel.calendar(daily_df))
