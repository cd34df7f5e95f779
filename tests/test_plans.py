"""Physical plan properties: pushdown, pruning, no pair-forming joins, no
row-at-a-time Python in batch plans."""

import pytest

from changeweave.plans import logs as L
from changeweave.plans import orders as O
from changeweave.plans import profiles as P


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [O.order_notifications, P.customer_profile_changes,
                                 L.late_records, O.order_funnel_counts, P.profile_history])
def test_no_pair_forming_joins_or_row_udfs(spark, odd, job):
    plan = _plan(job(spark, odd))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython"):
        assert bad not in plan


def test_as_of_join_forms_no_pairs(spark, odd):
    plan = _plan(O.orders_at_profile(spark, odd))
    assert "Join" not in plan.replace("BroadcastHashJoin", "")
    assert "Window" in plan


def test_replay_range_reaches_the_scan(spark, odd):
    df = L.log_replay(spark, odd, starts={0: 123}, ends={1: 456})
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    pushed = [line for line in text.split("\n") if line.startswith("PushedFilters")][0]
    assert "offset,123" in pushed and "offset,456" in pushed


def test_decoding_reads_only_needed_columns(spark, odd):
    plan = _plan(O.order_notifications(spark, odd))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.split("\n") if "ReadSchema" in line]
    assert schemas and all("headers" not in s for s in schemas)
