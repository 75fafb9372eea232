"""Keyed reduction with a function of the caller's, for what no built-in aggregate offers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from riffle.functions.shipping import ship_with_tasks


def reduce_by_key(rows: DataFrame, key: str, value: str, combine: Callable[[Any, Any], Any],
                  keys_per_task: int = 100_000) -> DataFrame:
    """(key, value) with all values of a key put together two at a time by `combine`, which
    must give the same result in any order and grouping. Null values are left out.

    Values are combined inside each task first, so a key that most rows have moves only a few
    rows. A task holds up to `keys_per_task` keys before it hands them on."""
    pairs = rows.select(key, value).where(rows[value].isNotNull())

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            for name, one in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                held[name] = combine(held[name], one) if name in held else one
            if len(held) >= keys_per_task:
                yield _batch(held, batch.schema)
                held = {}
        if held:
            yield _batch(held, batch.schema)

    def of_key(partial: pa.Table) -> pa.Table:
        total = reduce(combine, partial[value].to_pylist())
        return pa.Table.from_batches([_batch({partial[key][0].as_py(): total}, partial.schema)])
    return pairs.mapInArrow(within_task, pairs.schema).groupBy(key).applyInArrow(of_key, pairs.schema)


def _batch(held: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(held), schema.types[0]), pa.array(list(held.values()), schema.types[1])], schema=schema)


ship_with_tasks(sys.modules[__name__])
