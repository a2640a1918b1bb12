"""Read and write binary files directly from Spark tasks, on any filesystem that PyArrow supports.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits the rows of exactly
one attempt to the directory's manifest, and readers only open files listed there. Orphaned files from failed or
speculative attempts are therefore never read.
"""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit

from wardwave.sources.files import Folder, resolve_task_filesystem

MANIFEST = "manifest"
_MANIFEST_SCHEMA = "name string, size long, n_items long"


def write_files[Item](
    df: DataFrame,
    path: str,
    suffix: str,
    prepare_items: Callable[[Iterator[pa.RecordBatch]], Iterable[Item]],
    write_items: Callable[[pa.NativeFile, Iterator[Item]], int],
) -> DataFrame:
    """Write each partition to files in the new or empty directory ``path`` and return the manifest.

    ``prepare_items`` converts a partition to items. ``write_items`` writes items to one file until it is full and
    returns the count to record in the manifest. Sorting by file name preserves row order.
    """
    folder = Folder(df.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.make(MANIFEST)
    output_uri = folder.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_task_filesystem(output_uri)
        items = iter(prepare_items(batches))
        attempt_id = uuid.uuid4().hex[:12]
        for file_index, first_item in enumerate(items):
            name = f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}-{attempt_id}{suffix}"
            with fs.open_output_stream(
                f"{root}/_{name}.draft", compression=None, buffer_size=1 << 20
            ) as stream:
                n_items = write_items(stream, chain([first_item], items))
                size = stream.tell()
            fs.move(f"{root}/_{name}.draft", f"{root}/{name}")
            yield pa.record_batch(
                {"name": [name], "size": [size], "n_items": [n_items]}
            )

    df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.mode("append").parquet(
        folder / MANIFEST
    )
    folder.write_note(f"{MANIFEST}/_complete", True)
    return read_manifest(df.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file, size, n_items`` for each committed file in ``path``. Raise if the write did not complete."""
    folder = Folder(spark, path)
    if not folder.exists(f"{MANIFEST}/_complete"):
        raise FileNotFoundError(f"{path} holds no finished write")
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(folder / MANIFEST)
    return manifest_df.select(
        concat(lit(f"{folder.qualified()}/"), "name").alias("file"), "size", "n_items"
    )


def repartition_by_size(df: DataFrame, bytes_per_task: int) -> DataFrame:
    """Repartition to about ``bytes_per_task`` per task, using all cores when there are enough rows.

    The ``size`` column gives the number of stored bytes that each row refers to.
    """
    row_count, total_bytes = df.agg(count("*"), F.sum("size")).first()
    n_tasks = max(
        math.ceil((total_bytes or 0) / bytes_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(max(1, min(row_count, n_tasks)))


def open_file(uri: str) -> io.BufferedReader:
    """Open a buffered, seekable reader for the file at a fully qualified URI."""
    fs, path = resolve_task_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), 1 << 20)
