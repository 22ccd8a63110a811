"""Stored builds: readers keep their tables whatever runs beside or after."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from domusflow import jobs
from domusflow.functions.aggregates import exact_mean
from domusflow.functions.listing import parse_price
from domusflow.plans import refresh as R
from domusflow.plans import reports as Rep
from domusflow.plans.star import star_view
from domusflow.settings import warehouse_root
from domusflow.sources.feed import split_feed_lines
from domusflow.sources.schemas import REFRESH_LOG
from domusflow.sources.tables import ListingSource
from domusflow.sources.warehouse import DERIVED, PUBLISHED, SILVER_ONLY, Warehouse

AS_OF = dt.date(2026, 7, 1)


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, f"{warehouse_root(spark)}/test-{uuid.uuid4().hex}")


def test_results_outlive_later_and_parallel_builds(spark, data_dir, warehouse):
    source = ListingSource(spark, f"{data_dir}/sf0.001")
    held = R.read_star(R.build_star(source, warehouse, AS_OF)).dim_location
    with ThreadPoolExecutor(2) as pool:
        builds = list(pool.map(lambda _: R.build_star(source, warehouse, AS_OF), range(2)))
    counts = {R.read_star(b).dim_location.count() for b in builds}
    assert counts == {held.count()} and held.count() > 0


def test_an_interrupted_build_is_never_read(spark, data_dir, warehouse):
    source = ListingSource(spark, f"{data_dir}/sf0.001")
    R.store_silver(source, warehouse.new_build(DERIVED), AS_OF)
    assert warehouse.latest_build(DERIVED) is None
    for current in (R.current_silver, R.current_star):
        build = current(source, warehouse, AS_OF)
        assert current(source, warehouse, AS_OF) == build


def test_the_silver_job_records_its_build(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    built = jobs.build_silver_listings(spark, root)
    latest = Warehouse.for_source(spark, root).latest_build(SILVER_ONLY)
    assert built.inputFiles() == R.read_silver(latest).inputFiles()


def test_the_dashboard_shows_the_published_gold(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    warehouse = Warehouse.for_source(spark, root)
    shown = jobs.publish_dashboard(spark, root).collect()
    published = warehouse.latest_build(PUBLISHED)
    view = star_view(R.read_star(published))
    by_visual = {}
    for r in shown:
        by_visual.setdefault(r["visual"], {}).setdefault(
            (r["scope"], r["label"], r["number"]), {})[r["measure"]] = r["value"]
    assert len(by_visual) == 13
    expected = {}
    for visual, rows in by_visual.items():
        for row in getattr(Rep, visual)(view).collect():
            row = row.asDict()
            scope = row.pop("scope", "all" if visual == "market_kpis" else "group")
            label = next((row.pop(c) for c in ("country", "city", "property_type", "energy_rating")
                          if c in row), None)
            number = row.pop("bin_start", None)
            if "year" in row:
                number = row.pop("year") * 100.0 + row.pop("month")
            expected.setdefault(visual, {})[
                "all" if scope == "all" else "group", label, number] = row
    assert by_visual == expected
    assert sum(len(m) for rows in by_visual.values() for m in rows.values()) == len(shown)
    jobs.publish_dashboard(spark, root)
    assert warehouse.latest_build(PUBLISHED) == published


def test_reports_leave_the_published_tables_alone(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    jobs.refresh_warehouse(spark, root)
    warehouse = Warehouse.for_source(spark, root)
    published = warehouse.latest_build(PUBLISHED)
    before = R.read_star(published).fact_listing.count()
    jobs.market_kpis(spark, root).collect()
    assert warehouse.latest_build(PUBLISHED) == published
    assert R.read_star(published).fact_listing.count() == before
    assert before > jobs.fact_listing(spark, root).count()


def test_quoted_sections_and_line_breaks(spark):
    rest = "," * 14
    lines = [("f", 1, '1,"abc"def' + rest), ("f", 2, '2,ab"c,d"e' + rest),
             ("f", 3, "3,x" + rest + "\r\r"), ("f", 4, '4,"a\r b"' + rest)]
    rows = {r["line_no"]: r for r in split_feed_lines(spark.createDataFrame(
        lines, "file_name string, line_no long, line string")).collect()}
    assert all(r["reason"] is None for r in rows.values())
    assert rows[1]["f_property_type"] == '"abc"def'
    assert rows[2]["f_property_type"] == 'ab"c,d"e'
    assert rows[3]["f_energy_rating"] == "\r"
    assert rows[4]["f_property_type"] == "a\r b"


def test_means_of_large_values_and_nan(spark):
    def mean(*values):
        return spark.createDataFrame([(v,) for v in values], "x double").agg(
            exact_mean("x")).first()[0]

    assert mean(1e40, 0.0) == 5e39 and mean(0.1, 0.2, None) == pytest.approx(0.15)
    assert str(mean(float("nan"), 10.0, 20.0)) == "nan" and mean(None) is None


def test_prices_end_where_the_number_ends(spark):
    df = spark.createDataFrame([("5000\n",), ("5000\r",), ("5000",)], "price string")
    assert [r[0] for r in df.select(parse_price(F.col("price"))).collect()] == [None, None, 5000.0]


def test_late_rows_add_up(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    late = jobs.late_listing_arrivals(spark, root).groupBy("scope").agg(
        F.sum("late_rows")).collect()
    total = jobs.bronze_load_profile(spark, root).agg(F.sum("late_rows")).first()[0]
    assert {tuple(r) for r in late} == {("all", total), ("country", total)}
