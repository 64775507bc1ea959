"""Default dates and thresholds. Each can be overridden through a job parameter."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from wardcast.columns import (
    CURATED_MEASURES,
    DAY_KEY,
    ICU_BEDS,
    INFLUENZA_ADMISSIONS,
    INPATIENT_BEDS,
    INPATIENT_USED,
    MEASURES,
    OCCUPANCY,
    UTILIZATION,
)

HISTORY_START = date(2020, 1, 1)
MONITORING_START = date(2024, 6, 1)
SERVING_MODEL = "occupancy_ridge"

# Weight on squared underprediction errors: a shortage of staffed beds is worse than a surplus.
UNDERPREDICTION_PENALTY = 3.0


@dataclass(frozen=True)
class PullRules:
    """Validation rules for a raw pull. Hard checks block the load; soft checks only warn."""

    required_columns: tuple[str, ...] = (*DAY_KEY, OCCUPANCY)
    numeric_columns: tuple[str, ...] = CURATED_MEASURES
    duplicate_percent: float = 1.0
    max_missing: Mapping[str, float] = field(
        default_factory=lambda: {
            OCCUPANCY: 0.12,
            INPATIENT_USED: 0.10,
            UTILIZATION: 0.10,
        }
    )
    max_utilization: float = 1.5
    max_days_behind: int = 2


@dataclass(frozen=True)
class SnapshotRules:
    """Validation rules the typed snapshot must pass before it is used for training."""

    required_columns: tuple[str, ...] = (
        *DAY_KEY,
        OCCUPANCY,
        ICU_BEDS,
        UTILIZATION,
        INPATIENT_BEDS,
        INPATIENT_USED,
    )
    missing_errors: Mapping[str, float] = field(
        default_factory=lambda: {OCCUPANCY: 0.25, "state": 0.01, "date": 0.01}
    )
    missing_warnings: Mapping[str, float] = field(
        default_factory=lambda: {
            OCCUPANCY: 0.12,
            UTILIZATION: 0.12,
            INFLUENZA_ADMISSIONS: 0.20,
        }
    )
    max_utilization: float = 1.5
    capacity_factor: float = 1.1


@dataclass(frozen=True)
class HealthRules:
    """Data quality rules for batch health checks."""

    required_columns: tuple[str, ...] = MEASURES
    key_columns: tuple[str, ...] = DAY_KEY
    max_null_rate: float = 0.5
    max_null_rate_of: Mapping[str, float] = field(default_factory=dict)
    max_days_behind: int = 3


@dataclass(frozen=True)
class DriftRules:
    """Thresholds for detecting distribution drift."""

    psi_significant: float = 0.2
    psi_moderate: float = 0.1
    # The Kolmogorov distribution's critical value at the 5% level.
    ks_critical: float = 1.3581
    ks_level: float = 0.05
    widespread_share: float = 0.3
    missingness_factor: float = 1.5
    missingness_jump: float = 0.1


@dataclass(frozen=True)
class PredictionRules:
    """Health check thresholds for a model version's predictions."""

    psi_threshold: float = 0.2
    dead_fraction: float = 0.5
    max_stale_minutes: float = 60.0


@dataclass(frozen=True)
class PromotionRules:
    """Quality gates for promoting a run to Production. Omit a gate to disable it."""

    gates: tuple[str, ...] = (
        "beats_naive",
        "validation_pass",
        "reproducible",
        "under_rate_ok",
    )
    reproducibility_tolerance: float = 0.01
    max_underprediction_rate: float = 0.3


@dataclass(frozen=True)
class GoldenRules:
    """Maximum error regression allowed on a golden set before a release is blocked."""

    max_relative_growth: float = 0.10
    max_rate_growth: float = 0.10
    default_rate: float = 0.3
