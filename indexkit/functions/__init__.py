"""Column expressions shared by the operators and jobs."""

from indexkit.functions.numeric import (
    clip,
    is_plain_decimal,
    nan_to_null,
    percent_saving,
    rounded_percent_saving,
    sigmoid,
    strip_whitespace,
    weighted_sum,
)

__all__ = [
    "clip",
    "is_plain_decimal",
    "nan_to_null",
    "percent_saving",
    "rounded_percent_saving",
    "sigmoid",
    "strip_whitespace",
    "weighted_sum",
]
