"""Convert validation checks into one row per detected problem."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, when


def explode_problems(
    df: DataFrame, columns: Sequence[str], checks: Mapping[str, Column]
) -> DataFrame:
    """Return one row per input row and matching check, with ``columns`` and the check's name in ``problem``."""
    problem_names = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    return df.select(*columns, explode(problem_names).alias("problem")).where(
        "problem IS NOT NULL"
    )
