"""Exact patient and cohort heart-rate baselines, computed without sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    nullif,
    rint,
    shiftright,
    sort_array,
    sqrt,
    struct,
    when,
)

from wardwave.functions import trimming
from wardwave.operators.lookups import join_lookup
from wardwave.sources.scratch import checkpoint_to_scratch

_COHORT_KEYS = ("level", "diagnosis", "sex")
_UNKNOWN = "unknown"


def exact_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, bin_width: float
) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` per key, weighted by ``count``.

    A histogram locates the bins containing the middle ranks, so only their distinct values need sorting.
    """
    binned = counts.withColumn("_bin", rint(col(value_col) / bin_width))
    running_window = Window.partitionBy(*keys).orderBy("_bin")
    total = col("_total")
    running_count = col("_upto")
    count = col("count")
    median_ranks = [shiftright(total + 1, 1), shiftright(total, 1) + 1]

    def contains_rank(rank: Column) -> Column:
        return rank.between(running_count - count + 1, running_count)

    median_bins = (
        binned.groupBy(*keys, "_bin")
        .agg(F.sum(count).alias("count"))
        .withColumns(
            {
                "_upto": F.sum(count).over(running_window),
                "_total": F.sum(count).over(Window.partitionBy(*keys)),
            }
        )
        .filter(contains_rank(median_ranks[0]) | contains_rank(median_ranks[1]))
        .select(*keys, "_bin", total, (running_count - count).alias("_below"))
    )
    lower, upper = (
        F.max(when(contains_rank(rank), col(value_col))) for rank in median_ranks
    )
    return (
        binned.join(median_bins, [*keys, "_bin"])
        .withColumn(
            "_upto",
            col("_below")
            + F.sum(count).over(Window.partitionBy(*keys, "_bin").orderBy(value_col)),
        )
        .groupBy(*keys)
        .agg(((lower + upper) / 2).alias("median"))
    )


def cohort_hr_summary(readings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Roll up patient and reading counts and mean and median rate by diagnosis and sex, by diagnosis, and overall."""

    def normalise(name: str) -> Column:
        return nullif(F.lower(name), lit(""))

    def explode_cohorts(df: DataFrame) -> DataFrame:
        all_label = lit("all")
        diagnosis = col("diagnosis")
        sex = col("sex")
        cohorts = [
            (lit("sex"), diagnosis, sex),
            (lit("diagnosis"), diagnosis, all_label),
            (all_label,) * 3,
        ]
        memberships = array(
            *[
                struct(*[value.alias(name) for value, name in zip(c, _COHORT_KEYS)])
                for c in cohorts
            ]
        )
        return df.select(*df.drop(*_COHORT_KEYS).columns, inline(memberships))

    patient_attrs = metadata.select(
        "signame", *[normalise(name).alias(name) for name in ("diagnosis", "sex")]
    )
    enriched = checkpoint_to_scratch(
        join_lookup(readings.select("signame", "hr"), patient_attrs).fillna(_UNKNOWN)
    )
    patient_totals = enriched.groupBy(*patient_attrs.columns).agg(
        F.count("*").alias("n"), F.sum("hr").alias("total")
    )
    cohort_totals = (
        explode_cohorts(patient_totals)
        .groupBy(*_COHORT_KEYS)
        .agg(
            F.count("*").alias("n_patients"),
            F.sum("n").alias("n_readings"),
            (F.sum("total") / F.sum("n")).alias("mean_hr"),
        )
    )
    medians = exact_median(
        explode_cohorts(enriched).groupBy(*_COHORT_KEYS, "hr").count(),
        _COHORT_KEYS,
        "hr",
        bin_width=1 / 16,
    )
    return cohort_totals.join(
        medians.withColumnRenamed("median", "median_hr"), list(_COHORT_KEYS)
    )


def robust_hr_baseline(
    readings: DataFrame, n_sigma: float = 2.5, task_limit: int = 1_000_000
) -> DataFrame:
    """Estimate each patient's resting heart rate as the mean after sigma clipping to convergence.

    Patients with up to ``task_limit`` distinct rates are each processed in a single task. The rest are
    clipped by the same rule in distributed passes.
    """
    counts = checkpoint_to_scratch(readings.groupBy("signame", "hr").count())
    large_groups = (
        counts.groupBy("signame")
        .agg(F.count("*").alias("n"))
        .filter(col("n") > task_limit)
        .select("signame")
    )
    if large_groups.isEmpty():
        return _trim_in_tasks(counts, n_sigma)
    return _trim_in_tasks(
        join_lookup(counts, large_groups, how="left_anti"), n_sigma
    ).unionByName(
        _trim_in_passes(join_lookup(counts, large_groups, how="left_semi"), n_sigma)
    )


def _trim_in_tasks(counts: DataFrame, n_sigma: float) -> DataFrame:
    histograms = counts.groupBy("signame").agg(
        F.sum("count").alias("n_readings"),
        sort_array(collect_list(struct("hr", "count"))).alias("rates"),
    )
    clipped_stats = trimming.sigma_clipped_stats(
        col("rates.hr"), col("rates.count"), n_sigma
    )
    return histograms.withColumn("kept", clipped_stats).select(
        "signame", "n_readings", "kept.*"
    )


def _trim_in_passes(counts: DataFrame, n_sigma: float) -> DataFrame:
    """Sigma-clip heart rates in distributed passes.

    The retained rates always form a range, so each pass updates one row per patient without rewriting readings.
    """
    counts = checkpoint_to_scratch(counts)
    hr = col("hr")
    count = col("count")
    mean = col("baseline_hr")

    def build_stats(centre: Column) -> list[Column]:
        mean_offset = F.sum(count * (hr - centre)) / F.sum(count)
        variance = F.sum(count * (hr - centre) ** 2) / F.sum(count) - mean_offset**2
        return [
            F.sum(count).alias("n_kept"),
            (F.sum(count * hr) / F.sum(count)).alias("baseline_hr"),
            F.min(hr).alias("low_hr"),
            F.max(hr).alias("high_hr"),
            (
                n_sigma * sqrt(greatest(variance, lit(0.0))) + trimming.CLIP_TOLERANCE
            ).alias("reach"),
        ]

    has_outliers = greatest(mean - col("low_hr"), col("high_hr") - mean) > col("reach")
    state = checkpoint_to_scratch(
        counts.groupBy("signame").agg(
            F.sum(count).alias("n_readings"),
            lit(0).alias("n_rounds"),
            *build_stats(lit(0)),
        )
    )
    while not state.filter(has_outliers).isEmpty():
        clipped_stats = (
            join_lookup(counts, state.filter(has_outliers), how="inner")
            .filter(
                hr.between(col("low_hr"), col("high_hr"))
                & (F.abs(hr - mean) <= col("reach"))
            )
            .groupBy("signame", "n_readings", (col("n_rounds") + 1).alias("n_rounds"))
            .agg(*build_stats(mean))
        )
        state = checkpoint_to_scratch(
            state.filter(~has_outliers).unionByName(clipped_stats)
        )
    return state.drop("reach")
