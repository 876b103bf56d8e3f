"""Helpers shared by the operators: Arrow batch functions, samples and mapped files."""

from __future__ import annotations

import gc
import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from travelpanel.session import checkpoint_root


def map_batches(df: DataFrame, start: Callable[[], Callable[..., dict]], schema: str) -> DataFrame:
    """Run a function over Arrow batches of ``df``.

    ``start()`` runs once per task and returns a function that takes the
    columns of a batch as Python lists and returns the output columns by name.
    """
    fields = _parse_datatype_string(schema)
    assert isinstance(fields, StructType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.collect()  # frees the caches of this worker's last task, which may refer to each other
        arrow = to_arrow_schema(fields)
        process = start()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_pydict(
                    process(*(c.to_pylist() for c in part.columns)), schema=arrow
                )

    return df.mapInArrow(run, fields)


def filter_batches(df: DataFrame, column: str, start: Callable[[], Callable[[list], list]]) -> DataFrame:
    """Keep the rows of ``df`` for which a function of one column's values is true.

    All columns pass through as they are, whatever their names.
    """
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.collect()  # as above
        keep = start()
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                yield part.filter(pa.array(keep(part.column(at).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def id_fold(column: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """About ``bound`` rows at most, drawn by hashing the key, so a recomputed task draws the same."""
    total = rows.count()
    if total <= bound:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(1e6 * bound / total))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder, for files that workers memory-map.

    Mapping needs a folder that driver and executors all see as a file system,
    such as a network mount.
    """
    root = checkpoint_root(spark)
    if "://" in root or root.startswith("file:"):
        scheme, _, rest = root.partition(":")
        if scheme != "file":
            raise ValueError(f"spark.checkpoint.dir must be a mounted folder to memory-map files, not {root}")
        root = "/" + rest.lstrip("/")
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path
