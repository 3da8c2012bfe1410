"""Blocks: many texts in one row, coded by the distinct values that they hold.

Texts repeat their words. A block lists each distinct value once, with a code, and holds its texts
as codes. Values shared by the whole corpus are counted and joined per block and value, not per
occurrence, and no table of all values has to fit in any task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_ids():
    """Endless numbers for a task's blocks, unlike those of all other tasks of the job."""
    first = TaskContext.get().partitionId() << 32
    return iter(range(first, first + (1 << 32)))


def packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def unpacked(value: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(value), kind)


def with_values(blocks: DataFrame, entries: DataFrame, *values: str) -> DataFrame:
    """``blocks`` with ``entries``: for each of its codes with a value, the code and ``values``.

    ``entries`` has ``block``, ``code`` and ``values``; a block's entries are as few as its distinct values.
    """
    gathered = entries.groupBy("block").agg(F.collect_list(F.struct("code", *values)).alias("entries"))
    return blocks.join(gathered, "block", "left")


def values_by_code(entries: pa.Scalar, size: int, value: str) -> np.ndarray:
    """The entries' ``value`` in an array over the codes 0 to ``size`` - 1; 0 for codes without an entry."""
    found = np.zeros(size, np.int64)
    if entries.is_valid:
        found[entries.values.field("code").to_numpy()] = entries.values.field(value).to_numpy()
    return found
