"""The cleaning job on hand-built records covering each rule's edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inspectra.plans.clean import clean_inspections, clean_inspections_detail
from inspectra.plans.quality import attribute_records
from inspectra.schema import INSPECTIONS_SCHEMA
from tests.feed_rows import feed, point_body, replies, vocabulary

# Made-up feed records; ``inspection_id`` doubles as the test-case label.
CASES = [
    {"inspection_id": "abc"},                                   # 0 unparsable id
    {"inspection_id": "12.7"},                                  # 1 decimal id truncates
    {"inspection_id": "20", "state": "IN"},                     # 2 first copy fails later
    {"inspection_id": "20"},                                    # 3 ...so the id is gone
    {"inspection_id": "21", "inspection_type": None},           # 4 null type is not a copy
    {"inspection_id": "21.0"},                                  # 5 ...so this one counts
    {"inspection_id": "22", "aka_name": None},                  # 6 alias missing
    {"inspection_id": "23", "license_number": None},            # 7
    {"inspection_id": "24", "license_number": "0.0"},           # 8
    {"inspection_id": "25", "license_number": "x"},             # 9 kept with null license
    {"inspection_id": "26", "zip": None},                       # 10
    {"inspection_id": "27", "zip": "x"},                        # 11 kept with null ZIP
    {"inspection_id": "28", "zip": "02134"},                    # 12 stored as 2134
    {"inspection_id": "29", "state": "il"},                     # 13
    {"inspection_id": "30", "state": None},                     # 14
    {"inspection_id": "31", "results": None},                   # 15 kept
    {"inspection_id": "32", "results": "Out of Business"},      # 16
    {"inspection_id": "33", "results": "out of business"},      # 17 kept
    {"inspection_id": "34", "city": "CCHICAGO"},                # 18
    {"inspection_id": "35", "city": "CHICGAO"},                 # 19
    {"inspection_id": "36", "city": "NORTH"},                   # 20 exactly 80
    {"inspection_id": "37", "city": "OAK LAK"},                 # 21 tie goes to the earlier entry
    {"inspection_id": "38", "city": "CHICAGO HTS"},             # 22
    {"inspection_id": "39", "city": "CHICAGOCHICAGO"},          # 23
    {"inspection_id": "40", "city": None},                      # 24
    {"inspection_id": "41", "longitude": None, "address": "9 HIT RD"},   # 25 lookup hit
    {"inspection_id": "42", "latitude": None, "address": "9 MISS RD"},   # 26 lookup miss
    {"inspection_id": "43", "inspection_date": "2020-02-30T00:00:00.000"},  # 27
    {"inspection_id": "44", "violations": None},                # 28
    {"inspection_id": "45", "violations": "3. A | note | 03. B"},  # 29
    {"inspection_id": "46", "facility_type": None},             # 30
    {"inspection_id": "47", "risk": None},                      # 31
    {"inspection_id": "48", "dba_name": "straße ", "aka_name": None},  # 32
    {"inspection_id": "49", "violations": ""},                  # 33
]


@pytest.fixture(scope="module")
def cleaned(spark):
    geo = replies(
        spark,
        [(1, "9 HIT RD, Chicago, IL 60601", dt.datetime(2026, 1, 1), 200, point_body(-87.5, 41.5)),
         (2, "9 MISS RD, Chicago, IL 60601", dt.datetime(2026, 1, 1), 429, '{"message": "Too Many Requests"}')],
    )
    df = clean_inspections_detail(feed(spark, CASES), vocabulary(spark), geo)
    return {r.inspection_id: r for r in df.collect()}


def test_ids_and_first_copies(cleaned):
    assert 12 in cleaned
    assert 20 not in cleaned
    assert cleaned[21].ingest_seq == 5


def test_names(cleaned):
    assert cleaned[22].dba_name == cleaned[22].aka_name == "ACME FOODS LLC"
    assert cleaned[12].dba_name == "ACME DINER"
    assert cleaned[48].dba_name == "STRASSE "


def test_license_zip_state_results(cleaned):
    assert 23 not in cleaned and 24 not in cleaned
    assert cleaned[25].license_number is None
    assert 26 not in cleaned
    assert cleaned[27].zip is None
    assert cleaned[28].zip == "2134"
    assert 29 not in cleaned and 30 not in cleaned
    assert cleaned[31].results is None
    assert 32 not in cleaned
    assert cleaned[33].results == "out of business"
    assert 46 not in cleaned and 47 not in cleaned


def test_cities(cleaned):
    assert cleaned[34].city == "Chicago" and round(cleaned[34].city_score, 2) == 93.33
    assert cleaned[35].city == "Chicago" and round(cleaned[35].city_score, 2) == 85.71
    assert cleaned[36].city == "Worth" and cleaned[36].city_score == 80.0
    assert cleaned[37].city == "Oak Park"
    assert cleaned[38].city == "Chicago Heights" and round(cleaned[38].city_score, 2) == 84.62
    assert 39 not in cleaned and 40 not in cleaned


def test_coordinates(cleaned):
    assert (cleaned[41].latitude, cleaned[41].longitude, cleaned[41].backfilled) == (41.5, -87.5, True)
    assert (cleaned[42].latitude, cleaned[42].longitude, cleaned[42].backfilled) == (None, None, True)
    assert (cleaned[22].latitude, cleaned[22].longitude, cleaned[22].backfilled) == (41.88, -87.63, False)


def test_dates_and_violations(cleaned):
    assert cleaned[43].inspection_date is None
    assert cleaned[22].inspection_date == dt.date(2020, 1, 2)
    assert (cleaned[44].violations, cleaned[44].violations_list, cleaned[44].violation_num_list) == (None, [""], [])
    assert cleaned[45].violation_num_list == [3, 3]
    assert (cleaned[49].violations, cleaned[49].violations_list) == (None, [""])


def test_schema_and_laws(spark):
    df = clean_inspections(feed(spark, CASES), vocabulary(spark), replies(spark, []))
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in INSPECTIONS_SCHEMA]
    laws = df.agg(
        F.count("*").alias("n"),
        F.countDistinct("inspection_id").alias("ids"),
        F.count_if(F.col("dba_name").eqNullSafe(F.col("aka_name"))).alias("same_names"),
        F.count_if(F.col("state") != "IL").alias("other_states"),
    ).first()
    assert laws.n == laws.ids == laws.same_names
    assert laws.other_states == 0


def test_drop_attribution_matches_cleaning(spark):
    records = feed(spark, CASES)
    rules = {r.ingest_seq: r.rule for r in attribute_records(records, vocabulary(spark)).collect()}
    kept = {r.ingest_seq for r in clean_inspections_detail(records, vocabulary(spark), replies(spark, [])).collect()}
    assert {s for s, rule in rules.items() if rule == "kept"} == kept
    assert rules[0] == "bad id" and rules[3] == "later copy" and rules[4] == "null type"
    assert rules[2] == "state" and rules[8] == "zero license" and rules[23] == "city"


def test_result_independent_of_partitioning(spark):
    records = feed(spark, CASES)
    one = sorted(map(tuple, clean_inspections(records.coalesce(1), vocabulary(spark), replies(spark, [])).collect()))
    many = sorted(map(tuple, clean_inspections(records.repartition(7), vocabulary(spark), replies(spark, [])).collect()))
    assert one == many


def test_salted_fallback_gives_the_same_rows(spark, data_root):
    tables = f"{data_root}/odd"
    feed_df = spark.read.parquet(f"{tables}/inspection_feed.parquet")
    names = spark.read.parquet(f"{tables}/city_names.parquet")
    geo = spark.read.parquet(f"{tables}/geocode_replies.parquet")
    fixes = spark.read.parquet(f"{tables}/zip_fixes.parquet")
    broadcast = clean_inspections_detail(feed_df, names, geo, fixes)
    salted = clean_inspections_detail(feed_df, names, geo, fixes, max_broadcast_rows=0)
    cols = [f.name for f in INSPECTIONS_SCHEMA.fields] + ["backfilled"]
    assert sorted(map(tuple, broadcast.select(cols).collect())) == sorted(map(tuple, salted.select(cols).collect()))


def test_hot_id_and_hot_town(spark, capsys):
    # Made-up skewed feed: one id carries a third of the records, one town nearly all.
    changes = []
    for i in range(300):
        if i % 3 == 0:
            changes.append({"inspection_id": "777", "results": "Fail" if i == 0 else "Pass"})
        else:
            changes.append({"inspection_id": str(5000 + i), "city": "CHICAGO" if i % 10 else "EVANSTON"})
    records = feed(spark, changes)
    df = clean_inspections_detail(records, vocabulary(spark), replies(spark, []))
    rows = {r.inspection_id: r for r in df.collect()}
    assert rows[777].ingest_seq == 0 and rows[777].results == "Fail"
    assert len(rows) == 1 + 200
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and "partial_min" in plan


def test_opt_in_category_leaves_rows_unchanged(spark):
    records, names, geo = feed(spark, CASES), vocabulary(spark), replies(spark, [])
    plain = clean_inspections_detail(records, names, geo)
    tagged = clean_inspections_detail(records, names, geo, with_category=True)
    cols = [f.name for f in INSPECTIONS_SCHEMA.fields]
    assert sorted(map(tuple, plain.select(cols).collect())) == sorted(map(tuple, tagged.select(cols).collect()))
    assert {r.facility_category for r in tagged.collect()} == {"restaurant"}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_published_table_laws(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    names = spark.read.parquet(f"{tables}/city_names.parquet")
    df = clean_inspections(
        spark.read.parquet(f"{tables}/inspection_feed.parquet"), names, spark.read.parquet(f"{tables}/geocode_replies.parquet")
    )
    laws = df.agg(
        F.count("*").alias("n"),
        F.countDistinct("inspection_id").alias("ids"),
        F.count_if(F.col("inspection_id").isNull()).alias("null_ids"),
        F.count_if(~F.col("dba_name").eqNullSafe(F.col("aka_name"))).alias("names_differ"),
        F.count_if(F.col("state") != "IL").alias("other_states"),
        F.count_if(F.col("license_number") == 0).alias("zero_licenses"),
        F.count_if(F.col("results").isin("Out of Business", "Business Not Located")).alias("excluded"),
    ).first()
    assert laws.n == laws.ids and laws.null_ids == 0 and laws.names_differ == 0
    assert laws.other_states == 0 and laws.zero_licenses == 0 and laws.excluded == 0
    assert df.join(names.select(F.col("canonical").alias("city")), "city", "left_anti").count() == 0


def test_zip_corrections_are_opt_in(spark):
    # Made-up records without a ZIP, and made-up corrections for their addresses.
    records = feed(spark, [
        {"inspection_id": "61", "zip": None, "address": "5 FIX ST"},
        {"inspection_id": "62", "zip": None, "address": "6 TWO ZIPS ST"},
        {"inspection_id": "63", "zip": None, "address": "7 NO FIX ST"},
        {"inspection_id": "64", "zip": None, "address": "5 fix st"},
    ])
    fixes = spark.createDataFrame(
        [("5 FIX ST", "060601"), ("5 FIX ST", "060601"), ("6 TWO ZIPS ST", "60601"), ("6 TWO ZIPS ST", "60602")],
        "address string, zip string",
    )
    names, geo = vocabulary(spark), replies(spark, [])
    assert clean_inspections(records, names, geo).count() == 0
    fixed = {r.inspection_id: r.zip for r in clean_inspections(records, names, geo, zip_fixes=fixes).collect()}
    assert fixed == {61: "60601"}


def test_caller_supplied_resolver(spark, scratch):
    from inspectra.operators.enrichment import resolve_addresses

    def made_up_geocoder(keys):
        return [(41.0, -87.0) if "HIT" in k else None for k in keys]

    keys = spark.createDataFrame([("1 HIT RD",), ("1 HIT RD",), ("2 MISS RD",), (None,)], "address_key string")
    saved = {r.query: (r.latitude, r.longitude) for r in resolve_addresses(keys, made_up_geocoder, f"{scratch}/geo").collect()}
    assert saved == {"1 HIT RD": (41.0, -87.0), "2 MISS RD": (None, None)}
