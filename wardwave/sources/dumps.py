"""CSV dumps of the sample table: directories of part files that sort chronologically, each with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, substring_index

from wardwave.operators.archives import dump_fields, parse_archive_lines
from wardwave.operators.ordering import range_partition_and_sort
from wardwave.schemas import FILE_LINES, SAMPLES
from wardwave.sources.files import Folder, map_concurrently
from wardwave.sources.parquet import create_empty_df
from wardwave.sources.text_files import read_file_lines, with_file_positions

NUMBERED_DUMP_SCHEMA = f"dump_name string, pos bigint, {SAMPLES}"
# Marker file indicating that a dump was read back and matched its source table.
VERIFIED_MARKER = "_verified"
# Dumps above this row count are too large for manual inspection, so they are compressed.
MAX_PLAIN_ROWS = 100_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def sort_for_dump(samples_df: DataFrame, n_rows: int = 0) -> DataFrame:
    """Range-partition and sort samples by time and id. Pass ``n_rows`` to bound the size of each partition."""
    return range_partition_and_sort(samples_df, "time", "id", n_rows=n_rows)


def write_dump(ordered: DataFrame, path: str) -> None:
    """Write the output of :func:`sort_for_dump` as CSV."""
    dump_fields(ordered).write.options(**_CSV_OPTIONS).csv(path)


def write_compressed_dump(ordered: DataFrame, path: str) -> None:
    """Write the same CSV content as :func:`write_dump`, in ``.csv.gz`` part files."""
    dump_fields(ordered).write.options(**_CSV_OPTIONS, **_GZIP_OPTIONS).csv(path)


def read_dump(spark: SparkSession, path: str, positions: bool = False) -> DataFrame:
    """Read a dump's samples, with NaN as null. If ``positions`` is set, add ``dump_name`` and a 1-based ``pos``."""
    if not positions:
        return _normalize_columns(_scan_csv(spark, [path]))
    dump_name = lit(path.rstrip("/").rpartition("/")[2])
    df = with_file_positions(
        spark,
        lambda session: _scan_csv(session, [path]),
        lambda _: dump_name,
        lambda _: dump_name,
    )
    numbered_df = df.withColumn("line_no", col("line_no") + 1)
    return _normalize_columns(
        numbered_df.withColumnsRenamed({"file_name": "dump_name", "line_no": "pos"})
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read all dumps under ``archive_path``, returning the same columns as :func:`parse_archive_lines`.

    Verified dumps are read as multi-line CSV, since a quoted name may contain newlines; their rows have no line number
    and rely on ``id`` for ordering. Other files may be corrupt and are parsed line by line, so an unbalanced quote
    affects only that line.
    """
    folder = Folder(spark, archive_path)
    dump_names = (
        []
        if folder.is_file()
        else [name for name in folder.names() if not name.startswith(("_", "."))]
    )
    verified_flags = map_concurrently(
        lambda name: folder.exists(f"{name}/{VERIFIED_MARKER}"), dump_names
    )
    if not any(verified_flags):
        return parse_archive_lines(
            read_file_lines(spark, archive_path, with_folder=True)
        )
    verified_paths, unverified_paths = (
        [
            folder / name
            for name, is_verified in zip(dump_names, verified_flags)
            if is_verified == flag
        ]
        for flag in (True, False)
    )
    lines_df = (
        read_file_lines(spark, *unverified_paths, with_folder=True)
        if unverified_paths
        else create_empty_df(spark, FILE_LINES)
    )
    verified_df = _normalize_columns(
        _scan_csv(spark, verified_paths).withColumn(
            "file_name", substring_index("_metadata.file_path", "/", -2)
        )
    )
    return parse_archive_lines(lines_df).unionByName(
        verified_df, allowMissingColumns=True
    )


def _scan_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    csv_schema = SAMPLES.replace("time timestamp", "time string")
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .schema(csv_schema)
        .csv(paths)
    )


def _normalize_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "time": concat("time", lit("Z")).try_cast("timestamp"),
            "signame": coalesce("signame", lit("")),
        }
    )
