"""Test that every plan with a reference SQL statement returns exactly the same result as that statement."""

import pytest

from tests.support import assert_tables_equal, sql
from wardwave.plans.catalog import PLANS, STATEMENTS
from wardwave.session import settings


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_typical_data(spark, small_dir, name):
    assert_tables_equal(
        PLANS[name](spark, small_dir).toArrow(), sql(small_dir, STATEMENTS[name])
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_edge_cases_with_broadcast_disabled(
    spark, awkward_dir, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_tables_equal(
            PLANS[name](spark, awkward_dir).toArrow(),
            sql(awkward_dir, STATEMENTS[name]),
        )
