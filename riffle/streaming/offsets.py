"""Passing each topic record on once, whenever its copies arrive.

The offsets seen so far are kept as ranges, per topic partition. A partition is read
nearly in order, so its ranges merge into a few, however many records they cover. No time
limit is needed: a partition that is hours behind loses nothing, and a copy is known
however late it comes.

Each partition is dealt to several keys by blocks of offsets, so that a busy one is shared by
several tasks. Offsets are counted along the blocks of a key, so that its ranges merge too.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riffle.functions.shipping import ship_with_tasks

BLOCK, LANES = 1000, 8


def progress_ranges(progress: StreamingQueryProgress | dict) -> list[tuple[int, str, int, int, int]]:
    """(batch, topic, partition, from_offset, until_offset) of every topic partition that a batch
    looked at, from the query's progress. Partitions without new records have an empty range."""
    ranges = []
    for source in progress["sources"]:
        begin, end = (json.loads(o) if isinstance(o, str) else o or {} for o in (source["startOffset"], source["endOffset"]))
        for topic, partitions in end.items():
            for partition, until in partitions.items():
                start = begin.get(topic, {}).get(partition, 0)
                ranges.append((progress["batchId"], topic, int(partition), start, until))
    return sorted(ranges)


def place_in_lane(offsets: np.ndarray) -> np.ndarray:
    """Position of each offset along the blocks of its lane; following blocks of a lane touch."""
    return offsets // (BLOCK * LANES) * BLOCK + offsets % BLOCK


def seen(places: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each place lies in one of the disjoint, sorted ranges [start, end)."""
    at = np.searchsorted(starts, places, "right") - 1
    return (at >= 0) & (places < np.append(ends, 0)[at])


def merged(places: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with new places added; ranges that touch become one."""
    start, end = np.concatenate([starts, places]), np.concatenate([ends, places + 1])
    order = np.argsort(start)
    start, end = start[order], end[order]
    first = np.append(True, start[1:] != end[:-1]) if len(start) else np.zeros(0, bool)
    return start[first], end[np.append(first[1:], True)] if len(start) else end


def _unseen(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(side, np.int64) for side in (state.get if state.exists else ([], [])))
    for chunk in chunks:
        places = place_in_lane(chunk["offset"].to_numpy())
        fresh = ~seen(places, starts, ends) & ~chunk["offset"].duplicated().to_numpy()
        starts, ends = merged(places[fresh], starts, ends)
        yield chunk[fresh].drop(columns="_lane")
    state.update((starts.tolist(), ends.tolist()))


def records_once(records: DataFrame) -> DataFrame:
    """A stream of topic records without copies: each (topic, partition, offset) once, the first to arrive."""
    lane = F.floor(F.col("offset") / BLOCK) % LANES
    return (records.withColumn("_lane", lane).groupBy("topic", "partition", "_lane")
            .applyInPandasWithState(_unseen, records.schema, "starts array<bigint>, ends array<bigint>",
                                    "append", GroupStateTimeout.NoTimeout))


ship_with_tasks(sys.modules[__name__])
