"""Incrementally updated hourly heart-rate rollup per patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardwave.functions.rates import mean_valid_lead_rate
from wardwave.functions.times import DAY, HOUR, time_bucket_start
from wardwave.operators.ordering import last_per_key
from wardwave.operators.readings import hourly_summary
from wardwave.schemas import HEART_RATES
from wardwave.sources.chunked import ChunkedTable
from wardwave.sources.scratch import cached
from wardwave.sources.stored import read_table

_KEY_COLUMNS = ["signame", "hour_start"]
_SUMMARY_SCHEMA = (
    "signame string, hour_start timestamp, n_readings bigint, "
    "min_hr double, mean_hr double, max_hr double, last_hr double"
)


class HourlyRollup:
    """Hourly summaries, backed by a table of processed readings that distinguishes retries from late-arriving rows.

    An hour's reading count never decreases, so updated summaries are appended and the one with the highest count
    is current.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._hours = ChunkedTable(
            spark,
            f"{path}/hours",
            _SUMMARY_SCHEMA,
            [*_KEY_COLUMNS, "n_readings"],
            "hour_start",
            DAY,
        )
        self._ledger = ChunkedTable(
            spark,
            f"{path}/readings",
            "signame string, time timestamp, hr double",
            chunk=DAY,
        )

    def add(self, heart_rates: DataFrame) -> None:
        """Idempotently upsert the summaries for the hours in ``heart_rates``, reading only the affected days."""
        affected_days = self._ledger.append_new(
            heart_rates.withColumn("hr", mean_valid_lead_rate()), ["id"]
        )
        hour_start = time_bucket_start("time", HOUR).alias("hour_start")
        affected_keys = heart_rates.select("signame", hour_start).distinct()
        valid_df = self._ledger.read_chunks(affected_days).filter(col("hr").isNotNull())
        with cached(
            hourly_summary(
                valid_df.select("*", hour_start).join(
                    affected_keys, _KEY_COLUMNS, "left_semi"
                )
            )
        ) as updates_df:
            self._hours.append_new(updates_df)

    def read(self) -> DataFrame:
        """Return the current summary for each patient and hour."""
        return last_per_key(self._hours.read(), _KEY_COLUMNS, ["n_readings"])


def update_hourly_rollup(
    spark: SparkSession, heart_rates: str, target: str
) -> DataFrame:
    """Merge a batch of heart-rate rows into the hourly rollup at ``target`` and return the updated rollup."""
    rollup = HourlyRollup(spark, target)
    rollup.add(read_table(spark, heart_rates, HEART_RATES))
    return rollup.read()
