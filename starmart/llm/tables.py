"""Intermediate tables and corpus-wide counters that survive lost executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir, new_work_dir

_CHUNK = 1 << 14


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df`` written to the cluster's shared checkpoint folder, with no lineage before them."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """As ``checkpointed``, but kept as compressed columns: far smaller for rows of numbers and lists, in no order."""
    path = new_work_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def corpus_counts(df: DataFrame, size: int, add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """Add up ``size`` counters over all rows of ``df``.

    ``add`` adds one Arrow batch to a task's own counters. Tasks hand on only
    their counters, which Spark adds up chunk by chunk, so memory depends on
    ``size`` alone, on the driver too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, np.int64)
        for batch in batches:
            add(table, batch)
        for at in range(0, size, _CHUNK):
            part = table[at : at + _CHUNK]
            if part.any():
                yield _row(at // _CHUNK, part)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, kind, counts in zip(*(batch[c].to_pylist() for c in ("chunk", "kind", "counts")), strict=True):
                counts = np.frombuffer(counts, kind)
                sums[k] = sums[k] + counts if k in sums else counts.astype(np.int64)
        for k, counts in sums.items():
            yield _row(k, counts)

    schema = "chunk int, kind string, counts binary"
    out = np.zeros(size, np.int64)
    for row in df.mapInArrow(count, schema).repartition("chunk").mapInArrow(total, schema).collect():
        part = np.frombuffer(row.counts, row.kind)
        out[row.chunk * _CHUNK : row.chunk * _CHUNK + len(part)] = part
    return out


def _row(chunk: int, counts: np.ndarray) -> pa.RecordBatch:
    """One chunk of counters, in the narrowest type that holds them."""
    kind = np.min_scalar_type(int(counts.max()))
    return pa.RecordBatch.from_arrays(
        [pa.array([chunk], pa.int32()), pa.array([kind.str]), pa.array([counts.astype(kind).tobytes()], pa.binary())], ["chunk", "kind", "counts"]
    )


#: Bits of the filter that ``filter_of`` builds: 16 MB, whatever the number of keys.
FILTER_BITS = 1 << 27


def filter_of(keys: DataFrame, key: str) -> np.ndarray:
    """A bit for the low bits of every key, as bytes; ``may_hold`` asks it. It never misses a key it was built from."""
    place = F.col(key).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1  # Spark numbers bits and buckets from 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows.collect():  # 4,096 rows of 4 KB at most
        out[(row["bucket"] - 1) * 4096 : row["bucket"] * 4096] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return out


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be in the filter."""
    place = keys.astype(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
