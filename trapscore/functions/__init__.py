"""Column expressions shared by the jobs: keys, windows, normalisation, time."""

from trapscore.functions.columns import (
    device_norm, group_key, hour_of, model_norm, prob_or_zero, text_norm, utc_day,
)
from trapscore.functions.windows import check_window_minutes, tumbling_window

__all__ = [
    "device_norm", "group_key", "hour_of", "model_norm", "prob_or_zero", "text_norm",
    "utc_day", "check_window_minutes", "tumbling_window",
]
