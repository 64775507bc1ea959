"""Chronological splits, so that a model is never tested on dates before its training data."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.sql import day, derive, aliased_columns
from wardcast.operators.keyed import lookup
from wardcast.operators.series import Series

TEST_ROWS = 28
VALIDATION_DAYS = 14
TEST_DAYS = 30


def last_rows_split(test_rows: int, group_size: str = "position_total") -> str:
    """Build a SQL expression labeling each group's last ``test_rows`` by ``position`` as 'test'.

    All other rows are labeled 'train', including whole groups with ``test_rows`` rows or fewer.
    """
    return f"if({group_size} > {test_rows} and {group_size} - position < {test_rows}, 'test', 'train')"


def hold_out_last_rows(series: Series, test_rows: int = TEST_ROWS) -> DataFrame:
    """Add ``rows_from_end`` and a ``split`` column that holds out each group's last rows."""
    columns = {
        "rows_from_end": "position_total - position + 1",
        "split": last_rows_split(test_rows),
    }
    return derive(series.numbered().rows, columns).drop("position", "position_total")


def split_by_date_fraction(
    df: DataFrame, train_percent: int, validation_percent: int
) -> DataFrame:
    """Add ``split`` based on the rank of each row's date among its state's distinct dates."""

    def build_cutoff_expr(percent: int) -> str:
        return f"get(dates, int(size(dates) * {percent}L div 100))"

    # The collected set is bounded by the date range, regardless of a state's row count.
    state_dates = df.groupBy("state").agg(
        *aliased_columns(dates="sort_array(collect_set(date))")
    )
    cutoffs = state_dates.select(
        "state",
        *aliased_columns(
            validation_start=build_cutoff_expr(train_percent),
            test_start=build_cutoff_expr(train_percent + validation_percent),
        ),
    )
    split = (
        "case when date >= test_start then 'test' "
        "when date >= validation_start then 'validation' else 'train' end"
    )
    return derive(lookup(df, cutoffs, ["state"]), split=split).drop(
        "validation_start", "test_start"
    )


@dataclass(frozen=True)
class DateSplit:
    """Cutoff dates for a train/validation/test split shared by all states."""

    validation_start: date
    validation_end: date

    @classmethod
    def find(
        cls,
        df: DataFrame,
        validation_days: int = VALIDATION_DAYS,
        test_days: int = TEST_DAYS,
    ) -> "DateSplit | None":
        """Derive cutoffs from the latest distinct dates; return None if no training dates remain."""
        holdout_days = validation_days + test_days
        dates = df.select("date").where("date is not null").distinct()
        dates_desc = [
            row.date for row in dates.orderBy(F.desc("date")).take(holdout_days + 1)
        ]
        if len(dates_desc) <= holdout_days:
            return None
        return cls(dates_desc[holdout_days - 1], dates_desc[test_days])

    @property
    def is_training(self) -> str:
        return f"date < {day(self.validation_start)}"

    @property
    def is_validation(self) -> str:
        return (
            f"date between {day(self.validation_start)} and {day(self.validation_end)}"
        )

    @property
    def is_test(self) -> str:
        return f"date > {day(self.validation_end)}"
