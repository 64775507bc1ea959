"""SQL expressions for UTC dates and times, independent of the session time zone."""

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floored_micros(timestamp: str, unit_micros: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {unit_micros}))"


def utc_day(timestamp: str) -> str:
    epoch_days = f"{_floored_micros(timestamp, MICROS_PER_DAY)} div {MICROS_PER_DAY}"
    return f"date_from_unix_date(int({epoch_days}))"


def utc_hour(timestamp: str) -> str:
    return f"timestamp_micros({_floored_micros(timestamp, MICROS_PER_HOUR)})"


def time_slot(timestamp: str, minutes: float) -> str:
    """Return the start of the tumbling window containing ``timestamp``, in epoch microseconds."""
    return _floored_micros(timestamp, max(int(minutes * MICROS_PER_MINUTE), 1))


def minutes_between(start: str, end: str) -> str:
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_MINUTE})"


def parse_utc(string_expr: str) -> str:
    """Parse an ISO timestamp string that has no time zone as UTC."""
    return f"try_cast(concat({string_expr}, 'Z') as timestamp)"


def week_start(date_expr: str) -> str:
    """Return the Monday on or before ``date_expr``."""
    return f"trunc({date_expr}, 'week')"


def month_start(date_expr: str) -> str:
    return f"trunc({date_expr}, 'month')"
