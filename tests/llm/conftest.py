"""Fixtures that tune Spark for small tables and check query plans."""

import re

import pytest

from wakeline.llm import frames


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def no_python_tasks(monkeypatch):
    """Fail if any intermediate table is computed with Python on the executors."""
    original_materialize = frames.materialize

    def materialize_with_plan_check(df, label):
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD",
            df._jdf.queryExecution().optimizedPlan().toString(),
        )
        return original_materialize(df, label)

    monkeypatch.setattr(frames, "materialize", materialize_with_plan_check)
