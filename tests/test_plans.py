"""Physical plan checks for the flagship summary."""

import os

from sensorflow.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_parses_once_stays_in_jvm_and_prunes_the_scan(spark, data_root):
    df = batch.minute_type_summary(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    assert plan.count("from_json") == 1
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partition_key" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "SortAggregate" not in plan
    # One shuffle collapses repeated deliveries, one combines partial window aggregates.
    assert plan.count("Exchange hashpartitioning") == 2
