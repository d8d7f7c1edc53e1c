"""Column expressions shared by the operators."""

from pregao.functions.numeric import log_ratio, pct_change, real_rate, round_half_even
from pregao.functions.text import change_text, currency_text
from pregao.functions.time import (
    day_end,
    day_start,
    epoch_to_local,
    ntz,
    seconds_of_day,
    to_second_text,
)

__all__ = [
    "change_text",
    "currency_text",
    "day_end",
    "day_start",
    "epoch_to_local",
    "log_ratio",
    "ntz",
    "pct_change",
    "real_rate",
    "round_half_even",
    "seconds_of_day",
    "to_second_text",
]
