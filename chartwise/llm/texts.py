"""Row batches as Python texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

# Most bytes that Spark hands to Python at once; a longer text travels alone.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Keep batches of long texts from filling the executors' memory.

    This changes the session's setting, unless the session has a limit of its own.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def texts(column: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """The texts of an Arrow string column, one at a time; null counts as empty."""
    for value in column:
        yield value.as_py() or ""
