"""Test physical plan structure and partition balance when data is skewed toward one patient."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    assert_true,
    bit_xor,
    col,
    repeat,
    spark_partition_id,
    timestamp_micros,
    when,
    xxhash64,
)

from tests.support import assert_tables_equal, create_df
from wardwave.functions.times import DAY, MINUTE
from wardwave.operators import segments
from wardwave.operators.lookups import join_lookup
from wardwave.plans import monitor as monitor_plans
from wardwave.plans.catalog import PLANS
from wardwave.schemas import LEADS, HR_COLUMNS
from wardwave.session import settings
from wardwave.sources.dataset import load
from wardwave.sources.scratch import scratch_path, get_shared_root
from wardwave.sources.text_files import read_file_lines

# Simulate cluster-scale tables, which are too large to broadcast or coalesce into one partition.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}

BUILT_INS_ONLY = [
    *(
        name
        for name, plan in PLANS.items()
        if plan.__module__ == monitor_plans.__name__
    ),
    *"decode_messages dedupe_samples message_disorder append_recordings archive_coverage column_counts".split(),
    *"to_segments correct_rpeaks median_beat_template signal_gaps flatline_episodes resample_leads".split(),
    *"hr_alarm_episodes hr_rolling_baseline hr_before_events cohort_hr_summary batch_counter_resets".split(),
    *"alarm_outcomes reconcile_consumers".split(),
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BUILT_INS_ONLY)
def test_plan_has_no_python_udf_cartesian_product_or_forced_broadcast(
    spark, small_dir, name
):
    with settings(spark, LARGE_TABLE_CONF):
        physical_plan = get_physical_plan(PLANS[name](spark, small_dir))
    assert not re.search("Python|InArrow|InPandas|Cartesian|Broadcast", physical_plan)


def test_heart_rate_uses_one_shuffle_and_one_python_eval(spark, small_dir):
    empty_sampling_rates = create_df(spark, [], "signame string, fs double")
    with settings(spark, LARGE_TABLE_CONF):
        physical_plan = get_physical_plan(
            segments.heart_rate(
                load(spark, small_dir, "signal_samples"), empty_sampling_rates
            )
        )
    assert (
        physical_plan.count("Exchange"),
        physical_plan.count("ArrowEvalPython"),
    ) == (1, 1)


def test_as_of_join_does_not_recompute_block_summary(spark, small_dir):
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            get_physical_plan(monitor_plans.samples_with_hr(spark, small_dir)).count(
                "FileScan"
            )
            == 2
        )


def test_scans_prune_unused_columns(spark, small_dir):
    with settings(spark, LARGE_TABLE_CONF):
        physical_plan = get_physical_plan(monitor_plans.sample_counts(spark, small_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", physical_plan)) == {
        "signame:string,time:timestamp",
        "time:timestamp",
    }


def test_file_names_are_decoded_per_split_and_not_per_line(spark, tmp_path):
    (tmp_path / "p_signals.txt").write_text("0,1,2,3\n")
    physical_plan = get_physical_plan(
        read_file_lines(spark, str(tmp_path)).where(col("file_name").endswith(".txt"))
    )
    assert not [
        line
        for line in physical_plan.splitlines()
        if re.search("Filter .*regexp", line)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_is_salted_when_lookup_is_too_large_to_broadcast(spark, how):
    skewed_df = spark.range(30_000, numPartitions=24).select(
        "id", when(col("id") % 3 > 0, 7).otherwise(col("id")).alias("key")
    )
    lookup_df = spark.range(1, 3000, 2).select(
        col("id").alias("key"), repeat(col("id").cast("string"), 50).alias("fact")
    )
    assert "Broadcast" in get_physical_plan(
        join_lookup(skewed_df, lookup_df, ["key"], how)
    )
    low_threshold_conf = {
        **LARGE_TABLE_CONF,
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, low_threshold_conf):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"], how).withColumn(
            "task", spark_partition_id()
        )
        assert "Broadcast" not in get_physical_plan(joined_df)
        actual = joined_df.toArrow()
    assert_tables_equal(
        actual.drop_columns("task"), skewed_df.join(lookup_df, "key", how).toArrow()
    )
    assert actual["task"].to_pandas().value_counts(normalize=True).max() < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_between_aggregations_uses_aqe_skew_join_without_extra_scan(
    spark, how
):
    skewed_df = spark.range(30_000, numPartitions=12).select(
        xxhash64("id").alias("value"),
        when(col("id") % 3 > 0, 7).otherwise(col("id")).alias("key"),
    )
    lookup_df = spark.range(6000).groupBy((col("id") % 3000).alias("key")).count()

    def compute_checksums(joined_df):
        # Hash every column: Spark eliminates a left join on unique keys if no lookup column is used.
        return joined_df.groupBy("key").agg(
            bit_xor(xxhash64(*joined_df.columns)).alias("checksum")
        )

    aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, aqe_conf):
        join_lookup(
            skewed_df.where(assert_true(col("key") < 0, "read too early").isNull()),
            lookup_df,
            ["key"],
            how,
        )
        result = compute_checksums(join_lookup(skewed_df, lookup_df, ["key"], how))
        actual = result.collect()
    assert "skew=true" in get_physical_plan(result)
    assert sorted(actual) == sorted(
        compute_checksums(skewed_df.join(lookup_df, "key", how)).collect()
    )


def test_skewed_arrival_window_is_split_across_partitions_and_counts_all_samples(spark):
    n_samples, sample_idx = 3_000_000, col("id")
    samples = spark.range(n_samples).select(
        when(sample_idx >= 0, "long-term").alias("signame"),
        timestamp_micros((sample_idx * 1e6 / 360).cast("long")).alias("time"),
        timestamp_micros(sample_idx).alias("arrived_at"),
        *[
            (sample_idx % step == 0).cast("float").alias(lead)
            for lead, step in zip(LEADS, (360, 300, 240))
        ],
    )
    empty_sampling_rates = create_df(spark, [], "signame string, fs double")
    with settings(spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": "16"}):
        blocks = segments.signal_blocks(samples, MINUTE, "arrived_at", 1 << 18, 1 << 14)
        samples_per_partition = [
            row[1]
            for row in blocks.groupBy(spark_partition_id()).sum("n_own").collect()
        ]
        [rates] = segments.heart_rate_in_blocks(
            samples, empty_sampling_rates, MINUTE, "arrived_at"
        ).collect()
    assert (
        sum(samples_per_partition) == rates.n_samples == n_samples
        and max(samples_per_partition) < 0.3 * n_samples
    )
    assert [rates[name] for name in HR_COLUMNS] == pytest.approx([60, 72, 90])


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/work-"
    )


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
