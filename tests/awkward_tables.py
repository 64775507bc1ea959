"""Small edge-case input tables with many ties, gaps, duplicates and skewed keys.

All data is synthetic, including the malformed values and JSON bodies.
"""

import json
from datetime import UTC, date, datetime, timedelta
from math import nan
from random import Random

from tests.tables import HEADER, entry, july_timestamp, pull, run, stored_model
from wardcast.columns import (
    ICU_BEDS,
    INFLUENZA_ADMISSIONS,
    INPATIENT_BEDS,
    INPATIENT_USED,
    JSON_MEASURES,
    MEASURES,
    OCCUPANCY,
    UTILIZATION,
)
from wardcast.functions.metrics import METRICS

SKEWED_STATE = "HOT"
STATES = ["AA", "aa", " AA", "Ö'\\\"x,\r\ny", "𝔸", "￭", ""]
INVALID_NUMBERS = [
    None,
    "",
    "  ",
    "NaN",
    "Infinity",
    "1e999",
    "1,2",
    "12d",
    "0x1p3",
    "４２",
]
INVALID_NUMBERS += ["7\n", "\t7", ".", "1.2.3", "-", "9" * 400]
EDGE_CASE_NUMBERS = [" 12 ", "+5", "-3", "5.", ".5", "1.2E+1", "-0", "1e-2"]
INVALID_DATES = [
    "2024-02-30",
    "2024-7-1",
    " 2024-07-01",
    "2024-07-01T01:00:00.000",
    "2024-07-01\n",
]
INVALID_JSON_BODIES = [
    "",
    "[]",
    "null",
    '"text"',
    '{"a": 1} x',
    '{"a": 1}{"b": 2}',
    "{'a': 1}",
    '{"a": ',
]

SERVED_FEATURES = {
    OCCUPANCY: 1.0,
    f"{OCCUPANCY}_lag_3": -0.9,
    f"{INPATIENT_USED}_rolling_mean_5": 0.13,
    "day_of_week": 0.7,
    "month": 0.0,
    "it's ${unknown}": 0.3,
}


def _random_measures(rng: Random, day: date | None) -> dict:
    measures = {name: float(rng.randint(0, 30)) for name in MEASURES}
    measures |= {
        UTILIZATION: rng.choice(
            [-0.1, 0.0, 1.5, 1.6, *(rng.random() for _ in range(9))]
        ),
        INPATIENT_BEDS: 0.5,
        "inpatient_beds_used_covid": float(rng.random() < 0.3),
        "critical_staffing_shortage_today_no": float(bool(day) and day.month == 6),
    }
    if day and day.month == 6:
        measures[INFLUENZA_ADMISSIONS] = None
    return {
        name: rng.choices([value, None, nan], [30, 1, 1])[0]
        for name, value in measures.items()
    }


def _generate_daily_rows(rng: Random) -> list[dict]:
    days = [date(2023, 12, 10) + timedelta(days=3 * n) for n in range(40)]
    days += [date(2024, 5, 1) + timedelta(days=n) for n in range(61)]
    keys = [(state, day) for state in STATES[:4] for day in days if rng.random() < 0.7]
    keys += [
        (state, day)
        for n, state in enumerate(STATES[4:])
        for day in days[-1 - 17 * n :]
    ]
    keys += [
        (SKEWED_STATE, rng.choice([days[70], rng.choice(days)])) for _ in range(240)
    ]
    keys += [
        (None, days[3]),
        (None, days[3]),
        (None, days[-1]),
        ("AA", None),
        (None, None),
    ]
    rng.shuffle(keys)
    rows = [
        {
            "row_id": 7 * index - 100,
            "state": state,
            "date": day,
            **_random_measures(rng, day),
        }
        for index, (state, day) in enumerate(keys)
    ]
    return [
        row | {OCCUPANCY: None, ICU_BEDS: nan} if row["state"] == "aa" else row
        for row in rows
    ]


def _generate_feed_rows(rng: Random) -> list[dict]:
    def random_raw_measures() -> dict:
        pools = [[str(rng.randint(0, 9))], EDGE_CASE_NUMBERS, INVALID_NUMBERS]
        return {
            name: rng.choice(rng.choices(pools, [20, 1, 1])[0]) for name in MEASURES
        }

    keys = []
    for pull_id in (1, 2, 3, 4, 5, 6, 20, 40, 99):
        days = [
            str(july_timestamp(min(pull_id, 40) - lag_days).date())
            for lag_days in range(1, 5)
        ]
        keys += [
            (pull_id, state, day + rng.choice(["", "T00:00:00.000"]))
            for state in [*STATES, SKEWED_STATE, None]
            for day in days
        ]
    keys += [(3, SKEWED_STATE, "2024-07-02")] * 200
    keys += [
        (4, "AA", day)
        for day in [*INVALID_DATES, *INVALID_DATES[:2], None, None, "", " "]
    ]
    keys += [
        (40, "AA", day)
        for day in ("2019-12-31", "2020-01-01", "2024-05-20", "2025-01-01")
    ]
    rng.shuffle(keys)
    rows = [
        {
            "row_id": row_id,
            "pull_id": pull_id,
            "received_at": july_timestamp(
                pull_id, rng.choice([0, 24, 200, rng.randrange(900) / 64])
            ),
            "state": state,
            "date": day,
            **random_raw_measures(),
        }
        for row_id, (pull_id, state, day) in enumerate(keys)
    ]
    return [
        row | {INPATIENT_USED: "n/a"} if row["pull_id"] == 5 else row for row in rows
    ]


def _generate_pulls() -> list[dict]:
    renamed_header = [name.upper() if name == OCCUPANCY else name for name in HEADER]
    edge_cases = [
        pull(2, [*reversed(HEADER), "z", "é", "z"]),
        pull(6, renamed_header),
        pull(7),
        pull(8, []),
    ]
    return [
        *edge_cases,
        *map(pull, (1, 3, 4, 5, 40)),
        pull(20) | {"pulled_at": july_timestamp(23, 23.9)},
    ]


def _random_json_value(rng: Random):
    edge_cases = [*INVALID_NUMBERS, *EDGE_CASE_NUMBERS, True, [1], {"a": 1}, 1e12]
    return rng.choices([rng.randint(0, 9), "2.5", rng.choice(edge_cases)], [8, 3, 1])[0]


def _generate_json_records(rng: Random) -> list[dict]:
    bodies = [None, "{}", *INVALID_JSON_BODIES]
    for _ in range(80):
        record = {name: _random_json_value(rng) for name in JSON_MEASURES}
        record["state"] = rng.choice([*STATES, "  "])
        record["date"] = rng.choice(
            ["2024-07-01", "2020-01-01T00:00:00.000"] * 9 + INVALID_DATES
        )
        record |= rng.choice(
            [{}, {}, {"State": {"nested": None}}, {"date": "2019-12-31", "": 1}]
        )
        sampled_fields = {
            key: value for key, value in record.items() if rng.random() < 0.95
        }
        bodies.append(json.dumps(sampled_fields, indent=rng.choice([None, 2])))
    return [
        {"record_id": record_id, "body": body} for record_id, body in enumerate(bodies)
    ]


def _generate_forecasts(rng: Random) -> list[dict]:
    forecast_dates = [
        date(2024, 5, 20),
        date(2024, 5, 27),
        date(2024, 6, 10),
        date(2024, 6, 28),
    ]
    keys = [
        (state, day, h)
        for state in [*STATES, "NEW"]
        for day in forecast_dates
        for h in range(1, 8)
    ]
    keys += [(SKEWED_STATE, forecast_dates[1], 4)] * 110
    rows = []
    for version, values in {
        "v1": range(-3, 90),
        "V1": [7, 7, 7, 8],
        "v2": [0.0, -0.0, 9],
    }.items():
        for state, day, horizon in rng.choices(keys, k=330):
            day_start = datetime(day.year, day.month, day.day, tzinfo=UTC)
            rows.append(
                {
                    "state": state,
                    "forecast_date": day,
                    "target_date": day + timedelta(days=horizon),
                    "horizon": horizon,
                    "y_pred": rng.choices([rng.choice(values), None, nan], [20, 1, 1])[
                        0
                    ],
                    "model_version": version,
                    "written_at": day_start
                    + timedelta(minutes=rng.choice([0, 59, 60, 99_999])),
                }
            )
    future_forecast = next(
        row
        for row in rows
        if row["forecast_date"] == forecast_dates[3] and row["horizon"] > 2
    )
    null_prediction = {"model_version": "void", "y_pred": None}
    return [
        *rows,
        rows[0] | null_prediction,
        future_forecast | {"model_version": "late", "y_pred": 1.0},
    ]


def _generate_runs(rng: Random) -> list[dict]:
    def random_metric():
        return rng.choice([None, nan, 0.0, 0.3, 0.3, 0.25, 0.251, 0.2525, 4.0])

    names = [
        OCCUPANCY,
        f"{OCCUPANCY}_LAG_2",
        f"{OCCUPANCY}_flag",
        f"next_{OCCUPANCY}",
        "x",
        None,
    ]
    features = [
        {"name": n, "importance": i}
        for n in names
        for i in (None, nan, 0.0, 0.01, 0.005)
    ]
    return [
        run(
            run_id,
            model_name=rng.choice(["occupancy_ridge", "other", "Other"]),
            status=rng.choice(["completed"] * 4 + ["Completed", "failed"]),
            finished_at=rng.choice([None, july_timestamp(-6, 0), july_timestamp(-20)]),
            previous_run_id=(
                run_id - 1 if run_id > 60 else rng.choice([None, 1, 999, run_id, 30])
            ),
            validation_status=rng.choice(["PASS", "PASS", "pass", None]),
            naive_asymmetric_rmse=random_metric(),
            metrics=rng.choice(
                [None, *[{name: random_metric() for name in METRICS}] * 9]
            ),
            features=rng.choice(
                [None, [], features[:2], rng.choices([*features, None], k=25)]
            ),
        )
        for run_id in range(1, 141)
    ]


def _generate_registry_rows(rng: Random) -> list[dict]:
    stages = ["Production", "production", "Staging", "Archived"]
    names = ["other", "Other", "a/b"]
    random_entries = [
        entry(
            n,
            rng.choice([1, 2, 3, 999]),
            rng.choice(stages),
            1 + n % 4,
            rng.choice(names),
        )
        for n in range(10, 60)
    ]
    serving_entries = [
        entry(1, 1),
        entry(3, 2, day=2),
        entry(2, 1),
        entry(4, 1, "Staging"),
    ]
    return [
        *random_entries,
        *serving_entries,
        entry(5, 5, "Staging", name="young"),
        entry(6, 6, name="single"),
    ]


def _generate_requests(rng: Random) -> list[dict]:
    bodies = [None, "{}", '{"features": [1]}', '{"features": ""}', '{"features": {}}']
    for _ in range(90):
        features = {
            name: _random_json_value(rng)
            for name in SERVED_FEATURES
            if rng.random() < 0.97
        }
        bodies.append(
            json.dumps({"note": [1, {}], "features": features | {"state": "AA"}})
        )
    rows = [
        {
            "request_id": request_id,
            "received_at": july_timestamp(1 + request_id % 20),
            "body": body,
        }
        for request_id, body in enumerate([*bodies, *INVALID_JSON_BODIES])
    ]
    return [*rows, *[rows[20]] * 50, *rows[:8]]


def _generate_audit_rows(rng: Random) -> list[dict]:
    names = [
        *SERVED_FEATURES,
        f"{OCCUPANCY}_lag_7",
        f"{UTILIZATION}_rolling_mean_30",
        None,
    ]
    names += [INPATIENT_BEDS, "inpatient_beds_used_covid_lag_1"]
    uris = ["other/Production"] * 5 + [
        "a/b/Staging",
        "occupancy_ridge/Production",
        "lost/Staging",
    ]

    def random_value():
        return rng.choice([None, nan, -1.0, 99.0, *map(float, range(12))])

    return [
        {
            "audit_id": audit_id,
            "logged_at": july_timestamp(
                rng.choice([1, 2, 2, 2, 2, 9]), rng.choice([0, 6, 6, 7, 8.1, 24])
            ),
            "model_stage": "Production",
            "model_uri": f"models:/{rng.choice(uris)}",
            "state": rng.choice([*STATES, SKEWED_STATE, None]),
            "date": rng.choice(
                [None, date(2024, 5, 31), date(2024, 6, 30), date(2023, 12, 10)]
            ),
            "request_features": [
                {"name": name, "value": random_value()}
                for name in rng.choices(names, k=9)
            ],
            "predictions": [random_value() for _ in range(rng.choice([0, 7]))],
            "target_names": [],
            "flags": rng.choice(
                [[], ["negative_prediction"], ["exceeds_2x_training_max", None]]
            ),
            "latency_ms": random_value(),
        }
        for audit_id in range(300)
    ]


def _random_report(rng: Random) -> dict:
    def sample_fields(fields: dict) -> dict:
        return {key: value for key, value in fields.items() if rng.random() < 0.85}

    timestamp = f"2024-06-0{rng.randint(1, 2)}T{rng.choice(['00:00:00', '23:59:59'])}"
    alert = {
        "timestamp": timestamp,
        "severity": "warning",
        "source": "drift",
        "details": {"a": [1]},
    }
    feature_drift = [
        sample_fields(
            {"feature": name, "psi": rng.choice([0, 0.5, 0.5]), "drift_level": "none"}
        )
        | rng.choice([{}, {}, {"error": None}, {"error": "no values"}])
        for name in rng.choices("abc", k=rng.randint(0, 4))
    ]
    checks = ("schema", "completeness", "duplicates", "freshness")
    check_results = sample_fields(
        {
            name: sample_fields({"passed": rng.random() < 0.5, "x": [1]})
            for name in checks
        }
    )
    drift_level = rng.choice(["significant_drift"] * 6 + ["stable"])
    health = {
        "overall_health": "healthy",
        "n_rows": rng.choice([29, 30]),
        "checks": check_results,
    }
    return sample_fields(
        {
            "generated_at": timestamp,
            "alerts": [sample_fields(alert) for _ in range(rng.randint(0, 3))],
            "drift_report": sample_fields(
                {"overall_drift": drift_level, "per_feature_drift": feature_drift}
            ),
            "health_report": sample_fields(health),
        }
    )


def _generate_reports(rng: Random) -> list[dict]:
    return [
        {
            "report_id": report_id,
            "model_name": rng.choice(
                ["other"] * 9 + ["Other", "occupancy_ridge", *"uvwxyz"]
            ),
            "file_name": rng.choice(["monitoring_report_"] * 9 + ["monitoring-report_"])
            + f"20240601T{rng.randrange(300):06d}.json",
            "body": rng.choices(
                [
                    json.dumps(_random_report(rng), indent=1),
                    rng.choice(INVALID_JSON_BODIES),
                ],
                [9, 1],
            )[0],
        }
        for report_id in range(260)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    values = [None, nan, 1.0, 1.0, 1.25]
    return {
        "capacity_daily": _generate_daily_rows(rng),
        "capacity_feed": _generate_feed_rows(rng),
        "pulls": _generate_pulls(),
        "capacity_json": _generate_json_records(rng),
        "forecasts": _generate_forecasts(rng),
        "training_runs": _generate_runs(rng),
        "registry_log": _generate_registry_rows(rng),
        "stored_models": [
            stored_model(1, {OCCUPANCY: 1.0}, training_max=None),
            *(
                stored_model(run_id, SERVED_FEATURES, training_max=20.0)
                for run_id in (2, 3, 4)
            ),
        ],
        "golden_pairs": [
            {
                "run_id": n % 50 * 3,
                "y_true": rng.choice(values),
                "y_pred": rng.choice(values),
            }
            for n in range(200)
        ],
        "predict_requests": _generate_requests(rng),
        "prediction_audit": _generate_audit_rows(rng),
        "monitoring_reports": _generate_reports(rng),
    }
