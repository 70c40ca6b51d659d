"""Split ordered rows into ranges of roughly equal size without sorting or shuffling them."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit, struct, when
from pyspark.sql.types import ArrayType, StructType

from wakeline.functions.names import quote_all

# Together these cap the size of the sample used to choose boundaries, regardless of the row count.
MAX_RANGES = 16_384
_SAMPLES_PER_RANGE = 24

_PLACE = "_place"


@dataclass(frozen=True)
class RangeBoundaries:
    """Ascending boundaries over the columns in ``schema``. Each point maps column names to JSON values."""

    schema: StructType
    points: list[dict[str, Any]]

    def where(self, predicate: Callable[[dict[str, Any]], bool]) -> RangeBoundaries:
        """Return the boundaries that satisfy ``predicate``."""
        return RangeBoundaries(
            self.schema, [point for point in self.points if predicate(point)]
        )

    def number(
        self, df: DataFrame, output_col: str, only: Column | None = None
    ) -> DataFrame:
        """Add ``output_col``, the number of boundaries at or below each row. Rows not matching ``only`` get 0.

        Uses a binary search with one projection per step, so it stays in generated code and
        the plan stays small even with thousands of boundaries.
        """
        sort_key = struct(*quote_all(self.schema.names))
        indexed_df = df.withColumns(
            {
                _PLACE: sort_key if only is None else when(only, sort_key),
                output_col: lit(0),
            }
        )
        for bit in reversed(range(len(self.points).bit_length())):
            stride = 2**bit
            midpoints = from_json(
                lit(json.dumps(self.points[stride - 1 :: 2 * stride])),
                ArrayType(self.schema),
            )
            in_upper_half = when(
                get(midpoints, output_col) <= col(_PLACE), 1
            ).otherwise(0)
            indexed_df = indexed_df.withColumn(
                output_col, 2 * col(output_col) + in_upper_half
            )
        return indexed_df.drop(_PLACE)


def compute_range_boundaries(
    df: DataFrame, ranges: int, min_rows: int = 1
) -> RangeBoundaries:
    """Compute boundaries that split ``df`` into up to ``ranges`` ranges of roughly ``min_rows`` rows or more.

    Rows are ordered by all columns. Sampling only affects how balanced the ranges are. The boundaries
    become literals in the plan, so a retried task assigns each row to the same range.
    """
    row_count = df.count()
    ranges = min(ranges, MAX_RANGES, row_count // min_rows)
    if ranges < 2:
        return RangeBoundaries(df.schema, [])
    sample_df = df.sample(
        fraction=min(1.0, _SAMPLES_PER_RANGE * ranges / row_count), seed=0
    )
    quantiles_sql = f"transform(sequence(1L, {ranges - 1}), cut -> get(sample, int(size(sample) * cut div {ranges})))"
    boundaries_df = sample_df.selectExpr(
        "sort_array(collect_list(struct(*))) AS sample"
    ).selectExpr(f"to_json(array_compact({quantiles_sql})) AS points")
    return RangeBoundaries(df.schema, json.loads(boundaries_df.first().points))
