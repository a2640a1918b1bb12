"""Versioned storage for outputs that are replaced in full: monitor snapshots, exports and small streaming state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardwave.sources.files import Folder, OwnedEntries, new_token
from wardwave.sources.parquet import create_empty_df, read_parquet, write_parquet

_MARK, _COMMIT = "_versioned", "_committed"


class Versions:
    """A directory of numbered versions, where the highest committed version is current.

    A version is written to ``<number>/<attempt>`` and is committed once ``<number>/_committed`` references that
    attempt. Readers therefore never see a partial version, and a failed write never corrupts the previous one.
    Of the versions written by this process, only the latest ``keep`` are retained.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 30):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._own = OwnedEntries(self._folder)
        self._keep = keep

    @classmethod
    def resolve(cls, spark: SparkSession, path: str) -> str:
        """Return the current version's path if ``path`` is versioned, otherwise ``path`` itself."""
        if not Folder(spark, path).exists(_MARK):
            return path
        if current_path := cls(spark, path).current():
            return current_path
        raise FileNotFoundError(f"no version in {path} is complete")

    def current(self, before: int | None = None) -> str | None:
        """Return the path of the latest committed version, considering only versions below ``before`` if given."""
        for number in reversed(self._numbers()):
            if (before is None or number < before) and (
                attempt_id := self._attempt(number)
            ):
                return self._folder / f"{_format_version(number)}/{attempt_id}"
        return None

    def has(self, number: int) -> bool:
        """Return whether version ``number`` is committed."""
        return self._attempt(number) is not None

    @contextmanager
    def publishing(self, number: int | None = None) -> Iterator[str]:
        """Yield an output path and, on success, commit it as version ``number`` (the next version by default)."""
        self._folder.remember(_MARK, lambda: True)
        existing_versions = self._numbers()
        version_dir = self._own.claim(
            _format_version(
                max(existing_versions, default=0) + 1 if number is None else number
            )
        )
        attempt_id = new_token()
        yield self._folder / f"{version_dir}/{attempt_id}"
        self._folder.write_note(f"{version_dir}/{_COMMIT}", attempt_id)
        for expired_dir in sorted(
            {*map(_format_version, existing_versions), version_dir}
        )[: -self._keep]:
            self._own.discard(expired_dir)

    def write(self, df: DataFrame, number: int | None = None) -> None:
        """Publish ``df`` as a Parquet version."""
        with self.publishing(number) as path:
            write_parquet(df, path)

    def read(self, schema: str, before: int | None = None) -> DataFrame:
        """Read the version selected by :meth:`current`, or return an empty DataFrame if there is none."""
        path = self.current(before)
        return (
            read_parquet(self.spark, schema, path)
            if path
            else create_empty_df(self.spark, schema)
        )

    def _numbers(self) -> list[int]:
        return sorted(int(name) for name in self._folder.names() if name.isdecimal())

    def _attempt(self, number: int) -> str | None:
        return self._folder.read_note(f"{_format_version(number)}/{_COMMIT}")


def _format_version(number: int) -> str:
    return f"{number:010d}"
