"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

import datetime as dt

from domusflow.plans import reports
from domusflow.plans.silver import build_silver
from domusflow.sources.tables import ListingSource


def _sorted(rows):
    return sorted((tuple(r) for r in rows),
                  key=lambda t: tuple((v is None, "" if v is None else str(v)) for v in t))


def _silver_rows(spark, root, partitions: int):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        src = ListingSource(spark, root)
        raw = src.listing_raw.repartition(partitions)
        silver = build_silver(raw, src.city_lookup, src.type_bounds, dt.date(2026, 7, 1))
        by_city = reports.avg_price_by_city(silver).collect()
        return _sorted(silver.collect()), _sorted(by_city)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_silver_and_means_are_identical_under_any_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    first = _silver_rows(spark, root, 3)
    second = _silver_rows(spark, root, 13)
    assert first[0] == second[0]
    assert first[1] == second[1]
    ids = [r[0] for r in first[0]]
    assert len(ids) == len(set(ids))
