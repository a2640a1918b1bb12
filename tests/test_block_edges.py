"""Test time-blocked operators on random data concentrated around block boundaries and thresholds."""

import random

import pytest

from tests import awkward
from tests.support import assert_tables_equal, naive_timestamp_at, make_message, sql
from wardwave.plans.catalog import PLANS, STATEMENTS

ORDER_DEPENDENT_QUERIES = """
lead_traces monitor_snapshot samples_with_hr signal_gaps flatline_episodes resample_leads message_disorder hr_series
hr_alarm_episodes hr_alarm_stream hr_rolling_baseline hr_before_events batch_counter_resets cohort_hr_summary
live_trace_hr_stream signal_sessions_stream
""".split()


def random_walk(rng, start, steps, n):
    for _ in range(n):
        start += rng.choice(steps)
        yield start


def generate_value_runs(rng, values, change_prob):
    value = rng.choice(values)
    while True:
        yield (value := rng.choice(values) if rng.random() < change_prob else value)


@pytest.fixture(scope="module")
def random_dir(tmp_path_factory):
    rng = random.Random(7)
    samples, rates, messages, events = [], [], [], []
    for signame in map("p{}".format, range(60)):
        leads = [
            generate_value_runs(rng, [0.0, -0.0, 0.5, awkward.NAN], change_prob)
            for change_prob in (0.003, 0.1, 0.6)
        ]
        steps = rng.choice(
            [[100], [100] * 30 + [101, 10_000], [25] * 20 + [2, 4, 26], [50, 100]]
        )
        samples += [
            (1, signame, naive_timestamp_at(ms / 1000), *map(next, leads))
            for ms in random_walk(rng, -20_000, steps, 350)
        ]

        hr_values, batch_ids = (
            generate_value_runs(
                rng, [-1, 45, 50, 100, 110, 120, 130], rng.choice([0.005, 0.3])
            ),
            generate_value_runs(rng, [1, 2, 3], 0.1),
        )
        steps = rng.choice(
            [[90], [60] * 20 + [0, 0, 90, 120, 900, 14_400], [0, 2, 10], [1800]]
        )
        times = list(random_walk(rng, rng.choice([-30_000, -7500, -600]), steps, 400))
        rates += [
            (next(batch_ids), signame, naive_timestamp_at(t), *[next(hr_values)] * 3)
            for t in times
        ]
        events += [
            (
                signame,
                naive_timestamp_at(rng.choice(times) + rng.choice([0, 1, 1800])),
                None,
            )
            for _ in range(10)
        ]

        arrival_times = random_walk(rng, -200, [0, 0, 1, 2, 3, 30], 60)
        messages += [
            (
                0,
                naive_timestamp_at(t),
                make_message(signame, t - rng.choice([0, 1, 10, 11, -40])),
            )
            for t in arrival_times
        ]
    tables = {
        "signal_samples": samples,
        "inst_hr": rates,
        "ecg_messages": messages,
        "adverse_events": events,
    }
    tables_with_ids = {
        name: [(i, *row) for i, row in enumerate(rng.sample(rows, len(rows)))]
        for name, rows in tables.items()
    }
    return awkward.write_data_dir(tmp_path_factory.mktemp("random"), tables_with_ids)


@pytest.mark.parametrize("name", ORDER_DEPENDENT_QUERIES)
def test_time_blocked_plan_matches_reference_sql(spark, random_dir, name):
    expected = sql(random_dir, STATEMENTS[name])
    assert expected.num_rows
    assert_tables_equal(PLANS[name](spark, random_dir).toArrow(), expected)
