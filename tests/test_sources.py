"""Feed paging, caps and failures; JSON and CSV round trips of awkward text."""

import datetime as dt
import os
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inspectra.plans.clean import raw_records
from inspectra.schema import FEED_FIELDS, INSPECTIONS_SCHEMA, RAW_SCHEMA
from inspectra.sources import feed as feed_source
from inspectra.sources import files
from inspectra.sources.transport import ParquetFeedTransport, probe_total
from tests.feed_rows import feed


@pytest.fixture()
def small_feed(spark, scratch):
    """Five made-up records stored as a feed table."""
    path = f"{scratch}/feed.parquet"
    feed(spark, [{"inspection_id": str(i)} for i in range(5)]).coalesce(1).write.parquet(path)
    return path


def test_probe_total(small_feed):
    assert probe_total(ParquetFeedTransport(small_feed)) == 5
    assert probe_total(ParquetFeedTransport(small_feed, visible_records=3)) == 3
    assert probe_total(ParquetFeedTransport(small_feed, visible_records=0)) == 0


@pytest.mark.parametrize("page_size", [1, 2, 5, 7])
def test_pages_cover_the_feed(spark, small_feed, scratch, page_size):
    df = feed_source.fetch_feed_pages(spark, f"{scratch}/landing-{page_size}", transport="parquet", path=small_feed, pageSize=page_size)
    assert sorted(r.ingest_seq for r in df.collect()) == [0, 1, 2, 3, 4]
    assert [r.inspection_id for r in df.orderBy("ingest_seq").collect()] == ["0", "1", "2", "3", "4"]


@pytest.mark.parametrize("page_size", [2, 3, 9])
def test_stored_numbers_may_have_gaps(spark, scratch, page_size):
    path, numbers = f"{scratch}/gaps.parquet", [3, 4, 5, 2_000_000_000_000, 2_000_000_000_001, 2_000_000_000_007]
    shifted = F.element_at(F.array(*map(F.lit, numbers)), F.col("ingest_seq").cast("int") + 1).cast("bigint")
    rows = feed(spark, [{"inspection_id": str(i)} for i in range(6)]).withColumn("ingest_seq", shifted)
    # Two files whose numbers interleave, and are not in order.
    rows.repartition(2, "ingest_seq").sortWithinPartitions(F.desc("ingest_seq")).write.parquet(path)
    options = dict(transport="parquet", path=path, pageSize=page_size)
    df = feed_source.fetch_feed_pages(spark, f"{scratch}/landing", **options)
    assert [(r.ingest_seq, r.inspection_id) for r in df.orderBy("ingest_seq").collect()] == [(n, str(i)) for i, n in enumerate(numbers)]
    capped = feed_source.fetch_feed_pages(spark, f"{scratch}/capped", maxRecords=4, **options)
    assert sorted(r.ingest_seq for r in capped.collect()) == numbers[:4]


def test_cap_is_exact_inside_a_page(spark, small_feed, scratch):
    landing = f"{scratch}/capped"
    df = feed_source.fetch_feed_pages(spark, landing, transport="parquet", path=small_feed, pageSize=2, maxRecords=3)
    assert sorted(r.ingest_seq for r in df.collect()) == [0, 1, 2]
    landed = spark.read.schema(RAW_SCHEMA).json(landing)
    assert landed.count() == 3


def test_failing_page_fails_the_job(spark, scratch):
    missing = f"{scratch}/no-such-feed.parquet"
    with pytest.raises(Exception):
        feed_source.fetch_feed_pages(spark, f"{scratch}/landing", transport="parquet", path=missing, retries=0).count()


# Made-up awkward texts: quotes, separators, newlines, outer spaces, words read as null elsewhere.
AWKWARD = ['He said "hi", then left', "a | b|c", "line one\nline two", "  padded  ", "", "NA", "N/A", "None",
           "Ünïcödé ß", "tab\tinside", "back\\slash"]


def test_raw_json_round_trip(spark, scratch):
    rows = [(i, *[AWKWARD[(i + j) % len(AWKWARD)] if (i + j) % 5 else None for j in range(len(FEED_FIELDS))])
            for i in range(40)]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    files.write_json_lines(df, f"{scratch}/lines")
    files.write_json_arrays(df.repartition(3), f"{scratch}/arrays")
    for back in (files.read_json(spark, f"{scratch}/lines"), files.read_json(spark, f"{scratch}/arrays", array=True)):
        assert sorted(map(tuple, back.collect())) == sorted(rows)
    assert len([f for f in os.listdir(f"{scratch}/arrays") if f.startswith("part-")]) == 3


def test_csv_round_trip(spark, scratch):
    rows = []
    for i, text in enumerate(AWKWARD):
        rows.append((i, text, text, i * 10, "Restaurant", "Risk 1 (High)", text, "Lakemont", "IL", str(i),
                     dt.date(2020, 1, 1 + i), "Canvass", text, 41.5 + i / 7, -87.25, text or None, "restaurant",
                     [text, "", '3. "q"'], [3, None, 7] if i % 2 else []))
    df = spark.createDataFrame(rows, INSPECTIONS_SCHEMA)
    files.export_inspections_csv(df, f"{scratch}/csv")
    back = files.read_inspections_csv(spark, f"{scratch}/csv")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_csv_missing_list_gives_empty_and_bad_list_fails(spark, scratch):
    header = ",".join(f.name for f in INSPECTIONS_SCHEMA.fields)
    base = "1,A,A,2,R,Risk,addr,Lakemont,IL,1,2020-01-01,Canvass,Pass,1.0,2.0,v,r"
    os.makedirs(f"{scratch}/ok")
    with open(f"{scratch}/ok/part.csv", "w") as out:
        out.write(header + "\n" + base + ",,\n")
    row = files.read_inspections_csv(spark, f"{scratch}/ok").first()
    assert (row.violations_list, row.violation_num_list) == ([], [])
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/part.csv", "w") as out:
        out.write(header + "\n" + base + ',"[\\x01, oops",[1]\n')
    with pytest.raises(Exception):
        files.read_inspections_csv(spark, f"{scratch}/bad").collect()


def test_raw_records_drop_unread_columns(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/inspection_feed.parquet")
    assert raw_records(df).columns == ["ingest_seq", *FEED_FIELDS]
    assert raw_records(df.select("ingest_seq", *FEED_FIELDS)).columns == ["ingest_seq", *FEED_FIELDS]
    assert F is not None


def test_csv_null_tokens(spark, scratch):
    rows = [(1, "NA", "NA", 2, "R", "Risk", "N/A", "Lakemont", "IL", "1", dt.date(2020, 1, 1), "Canvass", "None",
             1.0, 2.0, "v", "r", ["NA"], [1])]
    df = spark.createDataFrame(rows, INSPECTIONS_SCHEMA)
    files.export_inspections_csv(df, f"{scratch}/csv")
    kept = files.read_inspections_csv(spark, f"{scratch}/csv").first()
    assert (kept.dba_name, kept.address, kept.results) == ("NA", "N/A", "None")
    nulled = files.read_inspections_csv(spark, f"{scratch}/csv", null_tokens=["NA", "N/A", "None"]).first()
    assert (nulled.dba_name, nulled.address, nulled.results, nulled.violations_list) == (None, None, None, ["NA"])


def test_failed_requests_are_retried(spark, small_feed, scratch):
    os.makedirs(f"{scratch}/markers")
    options = dict(transport="tests.flaky_transport:FirstAttemptFails", path=small_feed, markers=f"{scratch}/markers", pageSize=2)
    df = feed_source.fetch_feed_pages(spark, f"{scratch}/landing", retries=1, **options)
    assert sorted(r.ingest_seq for r in df.collect()) == [0, 1, 2, 3, 4]
    os.makedirs(f"{scratch}/markers2")
    options["markers"] = f"{scratch}/markers2"
    with pytest.raises(Exception):
        feed_source.fetch_feed_pages(spark, f"{scratch}/landing2", retries=0, **options).count()


def test_record_list_transport(spark, scratch):
    df = feed_source.fetch_feed_pages(spark, f"{scratch}/landing", transport="tests.flaky_transport:RecordListTransport", pageSize=2)
    rows = {r.ingest_seq: r for r in df.collect()}
    assert sorted(rows) == [0, 1, 2]
    assert (rows[0].zip, rows[0].latitude, rows[0].violations) == ("4711", "41.5", "1. X | 2. Y")
    assert rows[1].dba_name == "B" and rows[1].zip is None
    assert rows[2].results == "Pass"


def test_a_page_does_not_take_the_memory_of_its_whole_row_group(tmp_path):
    # Random text, made up for the test.
    texts = [os.urandom(250).hex() for _ in range(150_000)]
    columns = {name: pa.array(texts if name == "violations" else [None] * len(texts), pa.string()) for name in FEED_FIELDS}
    pq.write_table(pa.table({"ingest_seq": range(len(texts)), **columns}), tmp_path / "feed.parquet", row_group_size=len(texts))
    # A process of its own, since Arrow's peak counts from the start.
    read = (
        "import sys, pyarrow; from inspectra.sources.transport import ParquetFeedTransport;"
        "page = ParquetFeedTransport(sys.argv[1]).fetch_arrow(100_000, 100);"
        "print(pyarrow.default_memory_pool().max_memory(), *page['violations'].to_pylist())"
    )
    run = [sys.executable, "-c", read, str(tmp_path / "feed.parquet")]
    peak, *found = subprocess.run(run, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}, capture_output=True, text=True, check=True).stdout.split()
    assert found == texts[100_000:100_100]
    assert int(peak) < 40e6  # the row group holds 75 MB of text
