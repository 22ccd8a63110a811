"""Export-line parsing on made-up lines, good and malformed."""

from __future__ import annotations

from pyspark.sql import functions as F

from domusflow.sources.feed import (
    HEADER_LINE,
    quarantined_lines,
    read_export_files,
    split_feed_lines,
    typed_feed_rows,
)

GOOD = "5000000001,apartment,France,Paris,\"Center, West\",64.5,3,1,2,1990,\"250 000\",2023-03-04,New,gas,yes,B"


def _lines(spark, lines):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_parse_good_bad_and_skipped_lines(spark):
    # All lines are made up for the test.
    lines = [
        "﻿" + HEADER_LINE.upper(),
        GOOD + "\r",
        "",
        ",studio,\"\",Lyon,\"say \"\"hi\"\"\",,,,,,,,,,,",
        "L-5000000002,house,France,Lyon,x,1,1,1,1,1,1,1,1,1,1,1",
        "5000000003,house,France,Lyon,x,1e400,1,1,1,1,1,1,1,1,1,1",
        "5000000004,house,France,Lyon,x,12,5,1,1",
        "\"unterminated,house,France,Lyon,x,1,1,1,1,1,1,1,1,1,1,1",
        "99999999999999999999,house,France,Lyon,x,1,1,1,1,1,1,1,1,1,1,1",
        "+7, Düsseldorf ,Germany,Düsseldorf,x,-1,.5,2.,0,2030,1,1,1,1,1,1",
    ]
    split = split_feed_lines(_lines(spark, lines))
    now = F.lit("2026-01-01 00:00:00").cast("timestamp")
    good = {r["line_no"]: r for r in typed_feed_rows(split, now).collect()}
    bad = {r["line_no"]: r["reason"] for r in quarantined_lines(split, now).collect()}
    assert sorted(good) == [2, 4, 10]
    assert bad == {5: "bad_listing_id", 6: "bad_number", 7: "field_count",
                   8: "unclosed_quote", 9: "bad_listing_id"}
    g = good[2]
    assert (g["listing_id"], g["neighborhood"], g["surface_m2"], g["price"],
            g["energy_rating"]) == (5000000001, "Center, West", 64.5, "250 000", "B")
    q = good[4]
    assert q["listing_id"] is None and q["country"] == "" and q["neighborhood"] == 'say "hi"'
    assert q["surface_m2"] is None and q["energy_rating"] is None
    d = good[10]
    assert (d["listing_id"], d["property_type"], d["surface_m2"], d["num_rooms"],
            d["num_bathrooms"]) == (7, " Düsseldorf ", -1.0, 0.5, 2.0)


def test_read_export_files(spark, tmp_path):
    # Made-up export files for the test.
    (tmp_path / "a.csv").write_text(HEADER_LINE + "\n" + GOOD + "\n\n" + GOOD + "\r\n")
    (tmp_path / "b.csv").write_text(HEADER_LINE + "\n" + GOOD)
    rows = read_export_files(spark, str(tmp_path)).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"].rsplit("/", 1)[-1], []).append((r["line_no"], r["line"]))
    assert sorted(by_file["a.csv"]) == [(1, HEADER_LINE), (2, GOOD), (3, ""), (4, GOOD + "\r")]
    assert sorted(by_file["b.csv"]) == [(1, HEADER_LINE), (2, GOOD)]
    split = split_feed_lines(read_export_files(spark, str(tmp_path)))
    assert split.where("reason is null").count() == 3


def test_several_tasks_number_the_lines_of_one_file(spark, tmp_path):
    # Made-up lines of uneven length, with blank ones.
    text = {name: ["x" * (i * step % 23) + str(i) if i % 7 else "" for i in range(3000)]
            for name, step in (("a.csv", 5), ("b.csv", 11))}
    for name, lines in text.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_export_files(spark, str(tmp_path))
        assert rows.select(F.spark_partition_id()).distinct().count() > 4
        got = {(r["file_name"].rsplit("/", 1)[-1], r["line_no"]): r["line"] for r in rows.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(name, i + 1): line for name, lines in text.items() for i, line in enumerate(lines)}


def test_very_long_quoted_field(spark):
    # A made-up line whose quoted neighborhood is 51,000 characters long.
    neighborhood = "a, " * 17000
    line = f'1,house,France,Paris,"{neighborhood}",1,1,1,1,1,1,1,1,1,1,1'
    split = split_feed_lines(_lines(spark, [line]))
    rows = typed_feed_rows(split, F.lit("2026-01-01 00:00:00").cast("timestamp")).collect()
    assert len(rows) == 1 and rows[0]["neighborhood"] == neighborhood
