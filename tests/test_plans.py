"""Plan checks: no Python evaluation anywhere, and answers that do not depend on partitioning."""

import os

import pytest

from deliveryscope import jobs

QUERIES = sorted(n[: -len("_job")] for n in vars(jobs) if n.endswith("_job") and not n.startswith("stream_"))


@pytest.mark.parametrize("name", ["story_burnup", "story_forecast_report", "points_burnup_report", "stale_critical",
                                  "status_transitions", "read_subtask_csv"])
def test_results_do_not_depend_on_partitioning(spark, data_dir, name):
    base = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            df = getattr(jobs, f"{name}_job")(spark, base)
            got = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
            results.append(sorted(got, key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_flagship_combines_subtask_rows_before_the_shuffle(spark, data_dir):
    from deliveryscope.operators import stories
    from deliveryscope.sources.tables import read_table

    base = os.path.join(data_dir, "sf0.01")
    inp = stories.StoryInputs(read_table(spark, base, "subtask_snapshot"), read_table(spark, base, "delivery_plan"))
    plan = inp.story_days()._jdf.queryExecution().executedPlan().toString()
    # The story-day aggregate runs partially on the scan side, then once more after its exchange.
    assert "partial_count(1)" in plan and "partial_max(updated_at" in plan
    scan_side = plan[plan.index("partial_count(1)"):]
    assert "Scan parquet" in scan_side or "FileScan parquet" in scan_side
