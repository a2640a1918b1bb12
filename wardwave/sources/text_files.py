"""Read and write text files of any size, keyed by file name and line number.

A logical file is either a plain file or a partition directory ``file=<encoded name>/`` of ordered part files, which
is how Spark writes a long recording in parallel. A path ending in ``.parquet`` holds the same files
packed into a table, which avoids storing millions of small files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    translate,
    try_to_binary,
    try_url_decode,
    url_encode,
    when,
)

from wardwave import schemas
from wardwave.functions.columns import ColumnOrName
from wardwave.operators.lookups import join_lookup
from wardwave.operators.ordering import (
    block_offsets,
    prevent_filter_pushdown,
    range_partition_and_sort,
)
from wardwave.session import batched_listing, unless_set
from wardwave.sources.files import Folder, new_token, resolve_task_filesystem
from wardwave.sources.parquet import read_parquet
from wardwave.sources.scratch import checkpoint_to_scratch
from wardwave.sources.versions import Versions

# Leaves room for Spark's partition path escaping within the 255-byte file name limit.
_MAX_ENCODED_NAME_LENGTH = 150
# URL-encoded text never starts with this prefix.
_BASE64_PREFIX = "~"
# The partition name Spark uses for a null or empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_PART_NUMBER_PATTERN = r"/part-([0-9]+)[^/]*\z"


def write_file_lines(
    lines_df: DataFrame, path: str, *order_by: ColumnOrName, line: ColumnOrName = "line"
) -> None:
    """Write each ``line`` to the file given by ``file_name``, sorted by ``order_by``.

    Lines are range-partitioned so that one long file does not create a straggler task. If ``line`` is an
    expression, it is evaluated only after the shuffle.
    """
    _write_partitioned_text(
        range_partition_and_sort(
            _with_partition_folder(lines_df), "file", *order_by
        ).select("file", line),
        path,
    )


def write_file_contents(files_df: DataFrame, path: str) -> None:
    """Write each ``content`` value to the file given by ``file_name``."""
    # Per-file overhead dominates for small files, so repartition across all cores regardless of data size.
    repartitioned_df = files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism
    )
    text_df = _with_partition_folder(repartitioned_df).select("file", "content")
    folder = Folder(files_df.sparkSession, path)
    if folder.qualified().startswith("file:"):
        _write_to_mounted_fs(text_df, folder)
    else:
        _write_partitioned_text(text_df, path)


def read_file_lines(
    spark: SparkSession, *paths: str, with_folder: bool = False
) -> DataFrame:
    """Read every file under ``paths`` as rows of ``file_name``, zero-based ``line_no`` and ``line``.

    With ``with_folder``, the file name is prefixed with its parent directory name.
    """
    if len(paths) == 1 and _is_parquet_path(*paths):
        return read_parquet(spark, schemas.FILE_LINES, *paths)
    lines_df = with_file_positions(
        spark,
        lambda session: _scan_files(session, *paths),
        _logical_file_path,
        lambda location: _extract_file_name(location, with_folder),
    )
    return lines_df.select("file_name", "line_no", col("value").alias("line"))


def with_file_positions(
    spark: SparkSession,
    scan: Callable[[SparkSession], DataFrame],
    get_logical_path: Callable[[Column], Column],
    get_file_name: Callable[[Column], Column],
) -> DataFrame:
    """Add ``file_name`` and zero-based ``line_no`` to a scan; ``get_logical_path`` maps parts to their logical file.

    Files are split across tasks as usual. A first pass counts the rows in each split to compute its
    starting offset, which avoids sorting the rows themselves.
    """
    scan_df = _with_fixed_splits(spark, scan)
    indexed_df = scan_df.withColumn("_serial", monotonically_increasing_id())
    splits_df = (
        indexed_df.groupBy("_path", "_split")
        .agg(
            count("*").alias("count"),
            F.min("_serial").alias("_first"),
            F.max("_serial").alias("_last"),
        )
        .withColumn("_file", get_logical_path(col("_path")))
        .withColumn("file_name", get_file_name(col("_file")))
        .withColumn(
            "_part", regexp_extract("_path", _PART_NUMBER_PATTERN, 1).try_cast("long")
        )
    )
    offsets_df = block_offsets(splits_df, ["_file"], ["_part", "_path", "_split"])
    row_id = col("_serial")
    first_id = col("_first")
    line_no = when(
        row_id.between(first_id, col("_last")), col("_offset") + row_id - first_id
    ).otherwise(
        raise_error("the files or the split size changed after the lines were counted")
    )
    joined_df = join_lookup(
        indexed_df,
        checkpoint_to_scratch(offsets_df.drop("_file", "_part")),
        ["_path", "_split"],
    )
    numbered_df = joined_df.select(
        "file_name", line_no.alias("line_no"), *scan_df.drop("_path", "_split").columns
    )
    return prevent_filter_pushdown(numbered_df, ["file_name", "line_no"])


def read_file_contents(
    spark: SparkSession, path: str, suffix: str = "", with_empty: bool = True
) -> DataFrame:
    """Read the ``file_name`` and full ``content`` of the small files under ``path`` whose names end in ``suffix``.

    Spark's scan skips empty files. ``with_empty`` includes them by running a second listing on the executors.
    """
    if _is_parquet_path(path):
        return read_parquet(spark, schemas.FILE_CONTENTS, path).filter(
            col("file_name").endswith(suffix)
        )
    scan_df = _scan_files(
        spark, path, wholetext=True, pathGlobFilter=f"{{*{suffix},part-*}}"
    )
    files_df = scan_df.select(
        col("_metadata.file_path").alias("location"), col("value").alias("content")
    )
    if with_empty:
        files_df = files_df.unionByName(
            _find_empty_files(spark, path).withColumn("content", lit(""))
        )
    return (
        files_df.groupBy(
            _extract_file_name(_logical_file_path(col("location"))).alias("file_name")
        )
        .agg(F.max("content").alias("content"))
        .filter(col("file_name").endswith(suffix))
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the record manifest, with one row per ``line``."""
    if _is_parquet_path(path):
        return read_parquet(spark, schemas.MANIFEST_LINES, path).select("line")
    return spark.read.text(path).toDF("line")


def _with_partition_folder(df: DataFrame) -> DataFrame:
    """Add the ``file`` partition column, in ASCII for portability: URL-encoded, or Base64 if that is too long."""
    base64_name = concat(
        lit(_BASE64_PREFIX), translate(base64("file_name"), "+/=\r\n", "-_")
    )
    encoded_name = when(
        octet_length("file") <= _MAX_ENCODED_NAME_LENGTH, col("file")
    ).otherwise(base64_name)
    return df.withColumn("file", url_encode("file_name")).withColumn(
        "file", encoded_name
    )


def _write_partitioned_text(text_df: DataFrame, path: str) -> None:
    text_df.write.partitionBy("file").text(path)


def _write_to_mounted_fs(text_df: DataFrame, folder: Folder) -> None:
    """Write one part file per row to an executor-mounted file system, in the layout of :func:`_write_partitioned_text`.

    On such file systems Hadoop's writer adds a checksum file per part and may fork three processes to set permissions.
    Part files are named by content hash and renamed atomically, so task retries are idempotent.
    """
    if folder.exists():
        raise FileExistsError(f"{folder.path} exists already")
    folder.make()
    root_uri = folder.qualified()

    def write_part_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root_path), temp_name = (
            resolve_task_filesystem(root_uri),
            f"_draft-{new_token()}",
        )
        for batch in batches:
            for file, digest, text in zip(*batch.to_pydict().values()):
                fs.create_dir(
                    partition_dir := f"{root_path}/file={file}", recursive=False
                )
                with fs.open_output_stream(f"{partition_dir}/{temp_name}") as stream:
                    stream.write(text)
                fs.move(
                    f"{partition_dir}/{temp_name}",
                    f"{partition_dir}/part-00000-{digest}.txt",
                )
            yield pa.record_batch({"n_files": [batch.num_rows]})

    escaped_name = replace(replace("file", lit("%"), lit("%25")), lit("*"), lit("%2A"))
    partition_name = when(col("file") != "", escaped_name).otherwise(
        _HIVE_DEFAULT_PARTITION
    )
    payload = concat_ws("", "content", lit("\n")).cast("binary")
    parts_df = text_df.select(
        partition_name.alias("file"),
        md5(payload).alias("digest"),
        payload.alias("text"),
    )
    parts_df.mapInArrow(write_part_files, "n_files bigint").write.format("noop").mode(
        "append"
    ).save()


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _scan_files(spark: SparkSession, *paths: str, **options) -> DataFrame:
    """Recursively scan text files, resolving versioned exports to their current version."""
    resolved_paths = [Versions.resolve(spark, path) for path in paths]
    with batched_listing(spark):
        return spark.read.text(resolved_paths, recursiveFileLookup=True, **options)


def _with_fixed_splits(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Build a scan with deterministic file splits, adding each row's ``_path`` and ``_split``.

    By default, splits depend on the number of live executors. A scan takes that setting from the session that created
    it, so it is built in a cloned session with the minimum partition count pinned and shared via a global temp view.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    view_name = f"scan_{new_token()}"
    for key, value in unless_set(
        cloned_session,
        {_MIN_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)},
    ).items():
        cloned_session.conf.set(key, value)
    split_cols = {
        "_path": col("_metadata.file_path"),
        "_split": col("_metadata.file_block_start"),
    }
    scan(cloned_session).withColumns(split_cols).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _find_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``location`` of each empty file under ``path``, searching subdirectories in parallel."""
    root_uri = Folder(spark, Versions.resolve(spark, path)).qualified()

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = resolve_task_filesystem(root_uri)
        paths = [
            info.path
            for info in _list_entries(fs, root_path, recursive=False)
            if not info.is_file or info.size == 0
        ]
        yield pa.record_batch({"path": pa.array(paths, pa.string())})

    def list_empty_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = resolve_task_filesystem(root_uri)
        for entry_path in (
            entry_path for batch in batches for entry_path in batch["path"].to_pylist()
        ):
            empty_paths = (
                info.path
                for info in _list_entries(fs, entry_path, recursive=True)
                if info.is_file and info.size == 0
            )
            visible_paths = [
                quote(file, safe="/=")
                for file in empty_paths
                if not re.search("/[_.]", file.removeprefix(root_path))
            ]
            yield pa.record_batch({"location": pa.array(visible_paths, pa.string())})

    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, "path string"
    )
    return top_level_df.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        list_empty_files, "location string"
    )


def _list_entries(fs: FileSystem, path: str, recursive: bool) -> list[FileInfo]:
    """List the entries of the directory at ``path``, or the file itself if ``path`` is a file."""
    info = fs.get_file_info(path)
    return (
        [info]
        if info.is_file
        else fs.get_file_info(FileSelector(path, recursive=recursive))
    )


def _logical_file_path(location: Column) -> Column:
    """Return the partition directory of a part file, or the unchanged location of a plain file."""
    return regexp_replace(location, f"(/file=[^/]*){_PART_NUMBER_PATTERN}", "$1")


def _extract_file_name(location: Column, with_folder: bool = False) -> Column:
    def percent_decode(text: Column) -> Column:
        return try_url_decode(replace(text, lit("+"), lit("%2B")))

    # Locations are URIs. Partition names also have Spark's escaping on top of the _with_partition_folder encoding.
    name = percent_decode(substring_index(location, "/", -1))
    encoded = percent_decode(substr(name, lit(len("file=") + 1)))
    base64_decoded = try_to_binary(
        translate(encoded, f"-_{_BASE64_PREFIX}", "+/"), lit("base64")
    ).cast("string")
    decoded = when(encoded.startswith(_BASE64_PREFIX), base64_decoded).otherwise(
        try_url_decode(encoded)
    )
    name = coalesce(when(name.startswith("file="), decoded), name)
    parent_name = percent_decode(
        substring_index(substring_index(location, "/", -2), "/", 1)
    )
    return concat(parent_name, lit("/"), name) if with_folder else name
