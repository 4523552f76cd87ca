"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from stackwork.functions.hashing import uniform
from stackwork.functions.text import (
    ctime_to_timestamp,
    memory_to_gb,
    parse_run_name,
    RUN_NAME_PATTERN,
)
from stackwork.functions.math import sigmoid, safe_log10_minutes

__all__ = [
    "uniform",
    "ctime_to_timestamp",
    "memory_to_gb",
    "parse_run_name",
    "RUN_NAME_PATTERN",
    "sigmoid",
    "safe_log10_minutes",
]
