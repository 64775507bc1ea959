"""Naive single-node reference implementations of the features and models."""

import numpy as np
import pandas as pd

from wardcast.columns import (
    ADMISSIONS,
    INPATIENT_USED,
    MEASURES,
    OCCUPANCY,
    UTILIZATION,
)

TARGETS = [f"y_target_{horizon}" for horizon in range(1, 8)]


def _build_state_rows(history: pd.DataFrame) -> list[dict]:
    imputed = {}
    for name in MEASURES:
        non_null = history[name].dropna()
        imputed[name] = (
            history[name].fillna(non_null.median() if len(non_null) else 0).to_numpy()
        )
    rows = []
    for i, raw_row in enumerate(history.to_dict("records")[:-7]):
        row = {key: raw_row[key] for key in ("row_id", "state", "date")}
        row |= {name: imputed[name][i] for name in MEASURES}
        row |= {f"{name}_is_missing": int(np.isnan(raw_row[name])) for name in MEASURES}
        for name in (OCCUPANCY, UTILIZATION, INPATIENT_USED, *ADMISSIONS):
            row |= {
                f"{name}_lag_{k}": imputed[name][i - k] if i >= k else 0
                for k in (1, 7, 14)
            }
        for name in (OCCUPANCY, UTILIZATION):
            for window_size in (7, 14, 30):
                window = imputed[name][max(i - window_size + 1, 0) : i + 1]
                row[f"{name}_rolling_mean_{window_size}"] = window.mean()
                row[f"{name}_rolling_std_{window_size}"] = (
                    window.std(ddof=1) if i else 0
                )
            row[f"{name}_trend_7_14"] = (
                row[f"{name}_rolling_mean_7"] - row[f"{name}_rolling_mean_14"]
            )
        weekday = raw_row["date"].weekday()
        row |= {
            "day_of_week": weekday,
            "month": raw_row["date"].month,
            "is_weekend": int(weekday > 4),
        }
        row |= dict(zip(TARGETS, imputed[OCCUPANCY][i + 1 : i + 8]))
        rows.append(row | {"last_target_date": history["date"].iloc[i + 7]})
    return rows


def build_training_table(data_dir: str) -> pd.DataFrame:
    daily_df = pd.read_parquet(f"{data_dir}/capacity_daily.parquet").dropna(
        subset=["state", "date"]
    )
    state_groups = daily_df.sort_values(["date", "row_id"]).groupby("state")
    rows = [row for _, history in state_groups for row in _build_state_rows(history)]
    return pd.DataFrame(rows).sort_values("row_id", ignore_index=True)


def feature_matrix(df: pd.DataFrame) -> np.ndarray:
    return df.loc[:, MEASURES[0] : "is_weekend"].to_numpy(float)


def date_split(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    dates = sorted(set(df["date"]))
    return df[df["date"].isin(dates[:-44])], df[df["date"].isin(dates[-44:-30])]


def with_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def ridge(x: np.ndarray, y: np.ndarray, alpha: float = 1.0, weights=None) -> np.ndarray:
    """Fit ridge intercepts and coefficients by least squares, appending the L2 penalty as rows."""
    scale = np.sqrt(np.ones(len(x)) if weights is None else weights)[:, None]
    penalty = np.sqrt(alpha) * np.eye(x.shape[1] + 1)[1:]
    targets = np.vstack([scale * y, np.zeros((len(penalty), y.shape[1]))])
    return np.linalg.lstsq(np.vstack([scale * with_intercept(x), penalty]), targets)[0]


def ridge_forecast(
    train_df: pd.DataFrame, test_df: pd.DataFrame, alpha: float = 1.0
) -> np.ndarray:
    coefficients = ridge(feature_matrix(train_df), train_df[TARGETS].to_numpy(), alpha)
    return with_intercept(feature_matrix(test_df)) @ coefficients


def asymmetric_rmse(predicted: np.ndarray, actual: np.ndarray, axis=None):
    return np.sqrt(
        (np.where(predicted < actual, 3, 1) * (predicted - actual) ** 2).mean(axis)
    )
