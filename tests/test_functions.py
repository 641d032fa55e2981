"""Column functions on small hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from inspectra import functions
from inspectra.functions import (
    address_key,
    classify_facility,
    normalize_facility,
    pad_zip,
    parse_feed_date,
    rounded_ratio,
    split_violations,
    strip_whitespace,
    to_whole_number,
    violation_codes,
)


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_to_whole_number(spark):
    values = ["12", "12.7", "-0.5", "1e3", "04711", "10001234.0", "+7", "N/A", "#12", "", None,
              "47606-1234", "99999999999999999999", "-9223372036854775808", ".5", "5.", " 12", "TBD"]
    expected = [12, 12, 0, 1000, 4711, 10001234, 7, None, None, None, None,
                None, None, -9223372036854775808, 0, 5, None, None]
    got = [r[0] for r in one_column(spark, values).select(to_whole_number(F.col("v"))).collect()]
    assert got == expected


def test_parse_feed_date(spark):
    values = ["2020-01-02T00:00:00.000", "2019-02-30T00:00:00.000", "2019-03-04", "2019-03-04T00:00:00.000Z",
              "2019-03-04T00:00:00", "2019-03-04T00:00:00.1234567", "2019-3-04T00:00:00.000", "", None,
              "2019-03-04T23:59:59.123456", "03/04/2019"]
    expected = [dt.date(2020, 1, 2), None, None, None, None, None, None, None, None, dt.date(2019, 3, 4), None]
    got = [r[0] for r in one_column(spark, values).select(parse_feed_date(F.col("v"))).collect()]
    assert got == expected


def test_normalize_facility(spark):
    values = ["Daycare (2 - 6 Years)", "Bar/", " Grocery/Bakery ", "\tMobile_Food\n", None, "Long-Term Care"]
    expected = ["daycare (2   6 years)", "bar ", "grocery bakery", "mobile food", None, "long term care"]
    got = [r[0] for r in one_column(spark, values).select(normalize_facility(F.col("v"))).collect()]
    assert got == expected


def test_strip_whitespace_is_unicode_aware(spark):
    values = ["  a b 　", "\t x\n", "", None]
    got = [r[0] for r in one_column(spark, values).select(strip_whitespace(F.col("v"))).collect()]
    assert got == ["a b", "x", "", None]


def test_classify_facility(spark):
    values = ["STEAK HOUSE", "Day Care", "Kiosk", None, "Restaurant", "CHILDREN'S SERVICES FACILITY", "Church Kitchen"]
    expected = ["coffee shop", "healthcare", "other", "unknown", "restaurant", "daycare", "church"]
    got = [r[0] for r in one_column(spark, values).select(classify_facility(F.col("v"))).collect()]
    assert got == expected


def test_pad_zip(spark):
    values = ["2134", "47606", "123456", "7", None]
    got = [r[0] for r in one_column(spark, values).select(pad_zip(F.col("v"))).collect()]
    assert got == ["02134", "47606", "123456", "00007", None]


def test_split_and_codes(spark):
    values = ["3. A | note | 03. B", None, "", "1. X|Y | 99999999999. Z", " 3. lead | 12. ok"]
    df = one_column(spark, values).select(split_violations(F.col("v")).alias("l"))
    rows = df.select("l", violation_codes(F.col("l")).alias("c")).collect()
    assert [r.l for r in rows] == [["3. A", "note", "03. B"], [""], [""], ["1. X|Y", "99999999999. Z"], [" 3. lead", "12. ok"]]
    assert [r.c for r in rows] == [[3, 3], [], [], [1, None], [12]]


def test_rounded_ratio_half_even(spark):
    df = spark.createDataFrame([(1, 8), (23, 40), (3, 8), (0, 5), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.12, 0.57, 0.38, 0.0, None]


def test_address_key(spark):
    df = spark.createDataFrame([("1 W MAIN ST", "Lakemont", "IL", "4711"), ("2 E ST", "Lakemont", "IL", None),
                                (None, "Lakemont", "IL", "1")], "a string, c string, s string, z string")
    got = [r[0] for r in df.select(address_key(F.col("a"), F.col("c"), F.col("s"), F.col("z"))).collect()]
    assert got == ["1 W MAIN ST, Lakemont, IL 4711", "2 E ST, Lakemont, IL ", None]


def test_numbers_and_dates_are_exact_and_whole(spark):
    texts = {"99999999999e-11": 0, "1.99999999999e0": 1, "12\n": None, "1e3": 1000, "-2.5e1": -25, "0.00123e5": 123, "0e999": 0,
             "1e19": None, "9223372036854775807e0": 2**63 - 1, "-15e-1": -1, "1e99999999999": None, "1e-99999999999": 0, ".5e1": 5, "120e-1": 12}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.n for r in df.select("t", functions.to_whole_number(df.t).alias("n")).collect()} == texts
    late = spark.createDataFrame([("2020-01-02T00:00:00.000\n",)], "t string")
    assert late.select(functions.parse_feed_date(late.t)).first()[0] is None


def test_half_a_coordinate_pair_is_none(spark):
    from inspectra.functions.geo import geojson_point, parse_reply

    df = spark.createDataFrame([('{"features":[{"geometry":{"coordinates":[null, 41.5]}}]}',)], "body string")
    assert tuple(df.select(geojson_point(parse_reply(df.body)).alias("p")).first().p) == (None, None)
