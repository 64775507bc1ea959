"""Bounds checks for predictions, evaluated on raw values before clamping."""

from wardcast.functions.sql import labels_where, number, text

NEGATIVE_FLAG = "negative_prediction"
EXCESSIVE_FLAG = "exceeds_2x_training_max"


def is_excessive(prediction: str, training_max: float | None) -> str:
    """Check if a prediction exceeds twice ``training_max``; disabled unless that is positive."""
    if training_max is not None and training_max > 0:
        return f"({prediction} > {number(2 * training_max)})"
    return "false"


def flag(prediction: str, training_max: float | None) -> str:
    """Return the flag for the bound that a prediction violates, or null if there is none."""
    return (
        f"case when {prediction} < 0 then {text(NEGATIVE_FLAG)} "
        f"when {is_excessive(prediction, training_max)} then {text(EXCESSIVE_FLAG)} end"
    )


def flags(any_negative: str, any_excessive: str) -> str:
    """Return the flags for all bounds violated by a batch of predictions."""
    return labels_where({NEGATIVE_FLAG: any_negative, EXCESSIVE_FLAG: any_excessive})


def clamp_non_negative(prediction: str) -> str:
    """Clamp at zero, as occupancy cannot be negative. Unlike ``greatest``, this preserves nulls."""
    return f"if({prediction} < 0, 0, {prediction})"
