"""Run a vectorised text function over Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Text bytes handed to one call of a text function; a longer single text is handed over alone.
CHUNK_BYTES = 1 << 18
#: Rows that Spark may send to Python at once: keeps batches small when texts are long.
BATCH_ROWS = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that sums of scrambled values serve as hashes."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values += np.uint64(0x9E3779B97F4A7C15)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in one array, and the n+1 offsets between texts.  Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``limit`` bytes of text each, one row at least."""
    ends = utf8(batch.column(column))[1][1:]
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def keep_batches_small(spark: SparkSession) -> None:
    """Lower the session's limit of rows per Arrow batch to BATCH_ROWS if it is higher."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def add_text_columns(df: DataFrame, text_col: str, outputs: str, start: Callable[[], Callable],
                     limit: int = CHUNK_BYTES) -> DataFrame:
    """Add the columns ``outputs`` (a DDL string) computed from a text column.

    ``start`` runs once per task and returns a function from an Arrow array of
    texts to one array per output column.  A column of the input that has the
    name of an output is replaced by it; all other columns are kept.  Lowers
    the session's limit of rows per Arrow batch to BATCH_ROWS if it is higher.
    """
    keep_batches_small(df.sparkSession)
    added = StructType.fromDDL(outputs)
    names = set(added.names)
    schema = StructType([f for f in df.schema if f.name not in names] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in chunks(batch, text_col, limit):
                kept = [(n, c) for n, c in zip(part.schema.names, part.columns) if n not in names]
                made = compute(part.column(text_col))
                yield pa.RecordBatch.from_arrays([c for _, c in kept] + list(made),
                                                 [n for n, _ in kept] + added.names)

    return df.mapInArrow(run, schema)
