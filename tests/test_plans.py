"""Plan properties and grain invariants of the pipeline on a real feed."""

from __future__ import annotations

import datetime as dt
import re

from domusflow import jobs
from domusflow.plans import silver as silver_plan
from domusflow.plans.silver import build_silver
from domusflow.settings import BROADCAST_ROWS_KEY
from domusflow.sources.tables import ListingSource


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_has_no_python_and_no_cartesian(spark, data_dir):
    src = ListingSource(spark, f"{data_dir}/sf0.001")
    silver = build_silver(src.listing_raw, src.city_lookup, src.type_bounds, dt.date(2026, 7, 1))
    plan = _plan(silver)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "SortMergeJoin"):
        assert forbidden not in plan
    assert "BroadcastHashJoin" in plan


def test_only_fill_tables_over_the_limit_are_shuffled(spark, data_dir):
    src = ListingSource(spark, f"{data_dir}/sf0.001")

    def silver():
        return build_silver(src.listing_raw, src.city_lookup, src.type_bounds, dt.date(2026, 7, 1))

    expected = silver().collect()
    spark.conf.set(BROADCAST_ROWS_KEY, "15")
    try:
        limited = silver()
        plan = _plan(limited)
        assert re.search(r"SortMergeJoin \[city_key#\d+, _salt", plan)
        assert re.search(r"BroadcastHashJoin \[type#\d+\]", plan)
        assert sorted(map(str, limited.collect())) == sorted(map(str, expected))
    finally:
        spark.conf.unset(BROADCAST_ROWS_KEY)


def test_star_grain(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    checks = {r["check"]: r["failures"] for r in jobs.check_star_consistency(spark, root).collect()}
    assert checks and all(v == 0 for v in checks.values()), checks
    integrity = {r["key_column"]: r["orphan_keys"] for r in
                 jobs.check_key_integrity(spark, root).collect()}
    assert integrity == {"location_key": 0, "property_key": 0, "date_key": 0}


def test_refresh_is_repeatable(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = sorted(tuple(r) for r in jobs.refresh_warehouse(spark, root).collect())
    silver_a = sorted(tuple(r) for r in jobs.build_silver_listings(spark, root).collect())
    second = sorted(tuple(r) for r in jobs.refresh_warehouse(spark, root).collect())
    silver_b = sorted(tuple(r) for r in jobs.build_silver_listings(spark, root).collect())
    assert first == second and len(first) == 23
    assert silver_a == silver_b


def test_survivor_and_modes_aggregate_before_the_shuffle(spark, data_dir):
    src = ListingSource(spark, f"{data_dir}/sf0.001")
    silver = build_silver(src.listing_raw, src.city_lookup, src.type_bounds, dt.date(2026, 7, 1))
    plan = _plan(silver)
    assert "partial_min" in plan


def test_records_are_dealt_to_tasks_of_bounded_size(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(silver_plan, "ROWS_PER_TASK", 100)
    rows = silver_plan.dealt_evenly(spark.range(5000).coalesce(1))
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) < 200


def test_the_jvm_compiles_every_step_of_silver(spark, data_dir, capsys):
    """Methods of more than 8000 bytes are only interpreted, row by row."""
    src = ListingSource(spark, f"{data_dir}/sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        build_silver(src.listing_raw, src.city_lookup, src.type_bounds, dt.date(2026, 7, 1),
                     with_sources=True).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_one_id_holding_a_third_of_the_rows(spark):
    from pyspark.sql import functions as F

    from domusflow.operators.dedup import SortKey, first_per_key

    # Made-up rows: id 1 is a third of all rows, with many versions.
    rows = [(1, i % 97, f"v{i % 13}") for i in range(3000)] + [
        (i, 0, "x") for i in range(2, 6002)]
    df = spark.createDataFrame(rows, "id long, p long, t string").repartition(6)
    out = first_per_key(df, "id", [SortKey("p", True), SortKey("t")])
    assert out.count() == 6001
    hot = out.where(F.col("id") == 1).collect()[0]
    assert (hot["p"], hot["t"]) == (96, min(f"v{i % 13}" for i in range(3000) if i % 97 == 96))
