"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(x: Column) -> Column:
    """Logistic function 1 / (1 + e^-x)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def safe_log10_minutes(seconds: Column) -> Column:
    """log10(seconds / 60), NULL when seconds is NULL, zero or negative."""
    return F.when(seconds > 0, F.log10(seconds / F.lit(60.0)))
