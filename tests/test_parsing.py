import datetime as dt

import pytest

from tarmac.functions import parse_int32, parse_time_of_day, parse_travel_date

TIMES = [
    ("9:5:7", "09:05:07"),
    ("23:59:59", "23:59:59"),
    ("00:00:00", "00:00:00"),
    ("24:00:00", None),
    ("25:61:00", None),
    ("10:00", None),
    ("10:00:00.000", None),
    (" 09:15:00", None),
    ("09:15:00 ", None),
    ("1:2:3:4", None),
    ("9:5:7\n", None),
    ("", None),
    (None, None),
]

DATES = [
    ("2100-01-05", dt.datetime(2100, 1, 5)),
    ("2100-01-05 14:10:00", dt.datetime(2100, 1, 5, 14, 10)),
    ("2100-01-05 00:00:00", dt.datetime(2100, 1, 5)),
    ("2100-02-30", None),
    ("2100-01-05\n", None),
    ("2100-02-29", None),
    ("01/05/2100", None),
    ("2100-1-5", None),
    ("2100-01", None),
    ("TBD", None),
    (" 2100-01-05", None),
    ("2100-01-05 ", None),
    ("2100-01-05T10:00:00", None),
    ("2100.01.05", None),
    ("2100-01-05 24:00:00", None),
    ("2100-01-05 10:60:00", None),
    ("", None),
    (None, None),
]

INTS = [
    ("2", 2),
    ("-3", -3),
    ("007", 7),
    ("0", 0),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    ("2147483648", None),
    ("99999999999", None),
    (" 2", None),
    ("2.0", None),
    ("1e1", None),
    ("two", None),
    ("+2", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize(
    "parser, cases",
    [(parse_time_of_day, TIMES), (parse_travel_date, DATES), (parse_int32, INTS)],
    ids=["time_of_day", "travel_date", "int32"],
)
def test_parsers(spark, parser, cases):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(cases)], "i int, raw string")
    got = {r.i: r.v for r in df.select("i", parser("raw").alias("v")).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_padded_times_sort_in_time_order(spark):
    raw = ["9:5:7", "10:0:0", "09:05:06", "0:0:1", "23:0:0"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    ordered = [r.t for r in df.select(parse_time_of_day("raw").alias("t")).orderBy("t").collect()]
    assert ordered == ["00:00:01", "09:05:06", "09:05:07", "10:00:00", "23:00:00"]


def test_integer_with_a_final_line_break(spark):
    df = spark.createDataFrame([("2",), ("2\n",)], "n string")
    assert [r[0] for r in df.select(parse_int32("n")).collect()] == [2, None]


def test_strict_parsers_stop_on_bad_text(spark):
    good = spark.createDataFrame([("2100-01-05", "9:5:7", "2"), (None, None, None)], "d string, t string, n string")
    parsed = [parse_travel_date("d", strict=True), parse_time_of_day("t", strict=True), parse_int32("n", strict=True)]
    assert [tuple(r) for r in good.select(*parsed).collect()] == [(dt.datetime(2100, 1, 5), "09:05:07", 2), (None, None, None)]
    bad = spark.createDataFrame([("05/01/2100", "9:5", "two")], "d string, t string, n string")
    for column in parsed:
        with pytest.raises(Exception, match="not in an accepted form"):
            bad.select(column).collect()
    assert bad.select(parse_travel_date("d", "dd/MM/yyyy")).first()[0] == dt.datetime(2100, 1, 5)
