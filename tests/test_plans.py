"""Physical plans stay on the JVM: no Python UDFs, no Cartesian products or nested-loop
joins, and scans read only the columns an analysis uses."""

import contextlib
import inspect
import io

import pytest

from lapsekit import jobs

# Jobs that write tables or train models are checked elsewhere; these return lazy plans.
WRITERS = {
    "dormancy_alert",
    "source_load_validate",
    "churn_analysis_report",
    "daily_order_activity_stream",
    "customer_last_order_stream",
    "dormancy_alert_stream",
    "customer_segments_kmeans",
    "churn_propensity_model",
}
LAZY = [
    f
    for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == "lapsekit.jobs" and not n.startswith("_") and n not in WRITERS
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", LAZY, ids=[f.__name__ for f in LAZY])
def test_plan_is_jvm_only_and_pruned(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text
    # No scan of the order lines reads columns that no analysis uses.
    for line in text.splitlines():
        if line.startswith("ReadSchema:") and "order_id" in line:
            assert "discount" not in line or job.__name__ in {
                "customer_lifetime_value",
                "customer_lifetime_value_order_grain",
                "at_risk_high_value_accounts",
                "customer_360",
                "order_quality_report",
            }, line
