"""Streaming ingest over files landed in two waves, with a restart between them."""

import datetime as dt
import os


from tarmac.operators import cleaning
from tarmac.streaming import bookings as streaming

SCHEMA = streaming.BOOKING_FILE_SCHEMA


def made_up_rows():
    """Made-up booking rows: valid, rejected, copied within and across waves."""
    t1 = dt.datetime(2100, 1, 1, 8, 0, 0)
    t2 = dt.datetime(2100, 1, 4, 9, 30, 0)
    good = ("Ann", "Lee", "1 Road", "30", "EWR", "LAX", "2100-01-03", "economy", "9:5:7", "2")
    late = ("Bo", "Kim", "2 Road", "41", "EWR", "LAX", "2100-01-02", "first", "10:00:00", "1")
    bad = ("Cy", "", "3 Road", "22", "EWR", "LAX", "2100-01-03", "economy", "10:00:00", "1")
    zero = ("Di", "Ng", "4 Road", "22", "EWR", "SFO", "2100-01-03", "economy", "10:00:00", "0")
    wave1 = [("a.xml", 1, t1, *good), ("a.xml", 1, t1, *good), ("a.xml", 2, t1, *bad), ("a.xml", 3, t1, *zero)]
    wave2 = [("b.xml", 1, t2, *late), ("b.xml", 2, t2, *good), ("a.xml", 1, t1, *good)]
    return wave1, wave2


def test_ingest_resumes_without_loss_or_copies(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    wave1, wave2 = made_up_rows()
    for i, rows in enumerate([wave1, wave2]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/wave_{i}")
        streaming.ingest_bookings(spark, f"{landing}/*", f"{out}/bookings", f"{out}/quarantine", f"{out}/ckpt")
        streaming.track_late_bookings(spark, f"{landing}/*", f"{out}/late", f"{out}/ckpt_late")
        streaming.update_route_demand(spark, f"{landing}/*", f"{out}/totals", f"{out}/ckpt_totals")

    ingested = streaming.ingested_bookings(spark, f"{out}/bookings")
    all_rows = spark.createDataFrame(wave1 + wave2, SCHEMA)
    expected = cleaning.keep_valid(cleaning.parse_bookings(cleaning.distinct_deliveries(all_rows)))
    assert sorted(map(tuple, ingested.collect())) == sorted(map(tuple, expected.collect()))
    assert ingested.count() == 3

    quarantine = spark.read.parquet(f"{out}/quarantine").select("source_file", "row_no", "reason")
    assert sorted((r.source_file, r.row_no, r.reason) for r in quarantine.collect()) == [
        ("a.xml", 2, "missing_field"),
        ("a.xml", 3, "npass_zero"),
    ]

    late = streaming.late_bookings_table(spark, f"{out}/late").collect()
    assert sorted((r.source_file, r.row_no, r.hours_late) for r in late) == [("b.xml", 1, 33), ("b.xml", 2, 9)]

    totals = streaming.current_route_demand(spark, f"{out}/totals")
    assert {(r.source, r.dest): r.total_requests for r in totals.collect()} == {("EWR", "LAX"): 3}


def test_files_out_of_order_lose_no_row(spark, scratch):
    good = ("Ann", "Lee", "1 Road", "30", "EWR", "LAX", "2100-02-03", "economy", "9:5:7", "2")  # made up
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for i, day in enumerate([10, 5, 11, 5]):  # the last delivers the second file again
        rows = [(f"{day}.xml", n, dt.datetime(2100, 1, day), *good) for n in (1, 2)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/wave_{i}")
        streaming.ingest_bookings(spark, f"{landing}/*", f"{out}/bookings", f"{out}/quarantine", f"{out}/ckpt")
        streaming.update_route_demand(spark, f"{landing}/*", f"{out}/totals", f"{out}/ckpt_totals")
    got = [(r.source_file, r.row_no) for r in streaming.ingested_bookings(spark, f"{out}/bookings").collect()]
    assert sorted(got) == sorted((f"{day}.xml", n) for day in (5, 10, 11) for n in (1, 2))
    assert streaming.current_route_demand(spark, f"{out}/totals").first().total_requests == 6


def test_late_rows_rule(spark):
    rows = [
        ("f", 1, dt.datetime(2100, 1, 4, 0, 0, 0), dt.datetime(2100, 1, 3, 14, 0)),
        ("f", 2, dt.datetime(2100, 1, 3, 23, 59, 59), dt.datetime(2100, 1, 3, 14, 0)),
        ("f", 3, dt.datetime(2100, 1, 5, 1, 59, 0), dt.datetime(2100, 1, 3)),
    ]
    df = spark.createDataFrame(rows, "source_file string, row_no long, file_time timestamp_ntz, travelDate timestamp_ntz")
    got = {r.row_no: r.hours_late for r in streaming.late_rows(df).collect()}
    assert got == {1: 0, 3: 25}


def test_a_day_of_deliveries_has_few_files(spark, scratch):
    good = ("Ann", "Lee", "1 Road", "30", "EWR", "LAX", "2100-02-03", "economy", "9:5:7", "2")  # made up
    rows = [(f"{day}.xml", n, dt.datetime(2100, 1, day), *good) for day in (1, 2, 3) for n in range(40)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/landing")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with many rows: all tasks have some
    try:
        streaming.track_late_bookings(spark, f"{scratch}/landing", f"{scratch}/late", f"{scratch}/ckpt")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    written = spark.read.parquet(streaming.seen_dir_of(f"{scratch}/ckpt"))
    assert written.count() == len(rows) and len(written.inputFiles()) == 3
