"""Strict loads that stop, and rows set aside for their width."""

import json
import os

import pytest

from tarmac.plans import loading
from tarmac.plans.reservation_system import ReservationSystem
from tarmac.sources.datasets import BOOKING_REQUESTS, read_table
from tarmac.sources.saved_tables import SavedTables


def test_refused_and_unfinished_files_leave_no_row(spark, small_dir, scratch, monkeypatch):
    raw, tables = read_table(spark, small_dir, BOOKING_REQUESTS), SavedTables(spark, scratch)
    with monkeypatch.context() as stopped:
        stopped.setattr(SavedTables, "commit", lambda self: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            loading.load_files(SavedTables(spark, scratch), raw)
    assert tables.paths() == {}
    for _ in range(2):  # the second load finds nothing new
        verdicts = {r.source_file: r.n_loaded for r in loading.load_files(tables, raw).collect()}
        loaded = {r.source_file: r["count"] for r in tables.read(loading.BOOKINGS).groupBy("source_file").count().collect()}
        assert loaded == {name: n for name, n in verdicts.items() if n}
    assert 0 in verdicts.values() and loaded


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_widths_of_all_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    found = {(r.table_name, r.column_name): tuple(r[2:]) for r in loading.load_width_check(spark, path).collect()}
    system = ReservationSystem.from_dir(spark, path)
    tables = {
        "passenger": system.passenger, "class": system.classes, "seats": system.seats, "airports": system.airports,
        "flights": system.flights, "reservations": system.reservations, "check_in": system.check_in,
    }
    expected, aside = {}, []
    for name, df in tables.items():
        rows = [r.asDict() for r in df.collect()]
        for c in [c for c, kind in df.dtypes if kind == "string"]:
            width = {"firstname": 50, "lastname": 50, "address": 50, "Class_type": 50, "IATA_code": 10}.get(c, 20)
            sizes = [len(r[c]) for r in rows if r[c] is not None]
            expected[name, c] = (width, max(sizes, default=None), sum(n > width for n in sizes))
            aside += [(name, c)] * expected[name, c][2]
        assert loading.rows_that_fit(df).count() == len(rows) - loading.rows_too_long(df, name).count()
    assert found == expected
    saved = SavedTables.for_input(spark, path, "checked").read("too_long").collect()
    assert sorted((r.table_name, c) for r in saved for c in r["columns"]) == sorted(aside)
    assert all(len(json.loads(r["row"])[c]) > 10 for r in saved for c in r["columns"])
