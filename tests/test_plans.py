"""Plan shapes that matter at scale: pushdown, pruning, no Python on the hot path, no nested loops."""

import contextlib
import io
import os
import tempfile

from quoteflow.plans import jobs, queries
from quoteflow.sources import zones


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cleaning_stays_in_the_jvm(spark, data_root):
    # Adaptive plans show code generation only once executed; inspect the static plan.
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(queries.clean_quotes_query(spark, os.path.join(data_root, "sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "* Project" in plan  # the projection is inside whole-stage code generation


def test_window_delete_is_pushed_into_the_scan(spark, data_root):
    plan = _plan(queries.delete_dates_query(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters" in plan and "RECORDED_DATE" in plan.split("PushedFilters")[1].split("\n")[0]
    assert "Exchange" not in plan


def test_cleaned_zone_scan_prunes_partitions(spark, data_root):
    root = tempfile.mkdtemp(prefix="zone-") + "/cleaned"
    landed = spark.read.parquet(os.path.join(data_root, "sf0.001", "landed_quotes.parquet"))
    jobs.clean_raw_zone(spark, landed, root)
    plan = _plan(zones.read_cleaned_zone(spark, root, "2020-01-01", "2020-12-31"))
    assert "PartitionFilters: [isnotnull(batch_date" in plan and "2020-01-01" in plan


def test_projection_reaches_the_scan(spark, data_root):
    plan = _plan(queries.landing_delay_query(spark, os.path.join(data_root, "sf0.01")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.count(":") == 3  # object_key, landed_at, index_code only


def test_no_nested_loop_or_cartesian_joins(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    for q in (queries.zone_path_query, queries.filter_arrivals_query, queries.reconcile_history_vs_landed_query, queries.replay_load_outcomes_query):
        plan = _plan(q(spark, folder))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, q.__name__
