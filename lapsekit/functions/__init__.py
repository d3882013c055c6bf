"""Column expressions shared by the analyses; all are built-in Spark expressions."""

from lapsekit.functions.columns import (
    age_day_field,
    amount,
    calendar_days,
    composed,
    difference_round2,
    mean_round2,
    money,
    net_amount,
    pct,
    plain_name,
    ratio_round,
    round2,
    whole_days,
)

__all__ = [
    "age_day_field",
    "amount",
    "calendar_days",
    "composed",
    "difference_round2",
    "mean_round2",
    "money",
    "net_amount",
    "pct",
    "plain_name",
    "ratio_round",
    "round2",
    "whole_days",
]
