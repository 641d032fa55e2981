"""Streams: resumable ingest, restarts, damaged checkpoints, daily counts and incremental publishing."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from inspectra.plans import jobs
from inspectra.plans.clean import clean_inspections
from inspectra.plans.merge import merge_feed_slice, read_merge_log, read_published
from inspectra.sources.feed import feed_stream
from inspectra.streaming.daily_results import stream_daily_results
from inspectra.streaming.ingest import read_store, resume_feed_ingest
from inspectra.streaming.clean_append import streaming_clean_append
from tests.feed_rows import feed, replies, vocabulary


@pytest.fixture()
def stored_feed(spark, scratch):
    """Twelve made-up records with repeated ids, stored as a feed table."""
    changes = [{"inspection_id": str(1000 + i % 9), "results": ["Pass", "Fail", None][i % 3],
                "inspection_date": f"2020-01-{1 + i % 4:02d}T00:00:00.000"} for i in range(12)]
    changes[3]["state"] = "IN"
    path = f"{scratch}/feed.parquet"
    feed(spark, changes).coalesce(1).write.parquet(path)
    return path


def store_rows(df):
    return sorted(map(tuple, df.collect()))


def test_resume_after_stop_and_growth(spark, stored_feed, scratch):
    store, checkpoint = f"{scratch}/store", f"{scratch}/ck"
    first = resume_feed_ingest(spark, store, checkpoint, transport="parquet", path=stored_feed, pageSize=4, visibleRecords=5)
    assert sorted(r.ingest_seq for r in first.collect()) == [0, 1, 2, 3, 4]
    again = resume_feed_ingest(spark, store, checkpoint, transport="parquet", path=stored_feed, pageSize=4, visibleRecords=5)
    assert again.count() == 5
    full = resume_feed_ingest(spark, store, checkpoint, transport="parquet", path=stored_feed, pageSize=4)
    one_shot = resume_feed_ingest(spark, f"{scratch}/store2", f"{scratch}/ck2", transport="parquet", path=stored_feed, pageSize=5)
    assert store_rows(full) == store_rows(one_shot)
    assert sorted(r.ingest_seq for r in full.collect()) == list(range(12))


def test_streams_read_on_after_a_gap_in_the_numbers(spark, stored_feed, scratch):
    rows = spark.read.parquet(stored_feed).withColumn("ingest_seq", F.expr("ingest_seq + IF(ingest_seq < 5, 0, 5000000000)"))
    rows.write.parquet(f"{scratch}/gaps.parquet")
    options = dict(transport="parquet", path=f"{scratch}/gaps.parquet", pageSize=3, batchPages=1)
    for visible in (4, 12):
        store = resume_feed_ingest(spark, f"{scratch}/store", f"{scratch}/ck", visibleRecords=visible, **options)
    assert store_rows(store) == store_rows(rows.select(store.columns))
    stream = feed_stream(spark, f"{scratch}/ck2", **options)
    table = streaming_clean_append(stream, vocabulary(spark), replies(spark, []), f"{scratch}/t", f"{scratch}/l", f"{scratch}/ck2")
    assert store_rows(table) == store_rows(clean_inspections(rows, vocabulary(spark), replies(spark, [])))


@pytest.mark.parametrize("job", ["etl_refresh", "stream_daily_results", "stream_business_status"])
def test_jobs_take_all_records_around_a_gap(spark, stored_feed, scratch, job):
    rows = spark.read.parquet(stored_feed)
    for name, gap in (("whole", 0), ("gaps", 7_000_000_000)):
        rows.withColumn("ingest_seq", F.expr(f"ingest_seq + IF(ingest_seq < 5, 0, {gap})")).write.parquet(f"{scratch}/{name}/inspection_feed.parquet")
        vocabulary(spark).write.parquet(f"{scratch}/{name}/city_names.parquet")
        replies(spark, []).write.parquet(f"{scratch}/{name}/geocode_replies.parquet")
    found = [sorted(map(str, getattr(jobs, job)(spark, f"{scratch}/{name}", page_size=4).collect())) for name in ("whole", "gaps")]
    assert found[0] == found[1] != []


@pytest.fixture()
def spark_only_store(spark, stored_feed, scratch):
    """The folder of tables under a path that Spark's readers can open and others cannot."""
    spark.read.parquet(stored_feed).write.parquet(f"{scratch}/tables/inspection_feed.parquet")
    vocabulary(spark).write.parquet(f"{scratch}/tables/city_names.parquet")
    replies(spark, []).write.parquet(f"{scratch}/tables/geocode_replies.parquet")
    mount = os.path.basename(scratch).replace("_", "-")
    spark.sparkContext._jsc.hadoopConfiguration().set(f"fs.viewfs.mounttable.{mount}.link./in", f"file://{scratch}/tables")
    return f"viewfs://{mount}/in"


@pytest.mark.parametrize("job", ["stream_business_status", "stream_daily_results", "resume_feed_ingest", "etl_refresh", "ingest_cap"])
def test_jobs_read_pages_from_a_store_that_only_spark_opens(spark, spark_only_store, scratch, job):
    found = [sorted(map(str, getattr(jobs, job)(spark, at, page_size=4).collect())) for at in (f"{scratch}/tables", spark_only_store)]
    assert found[0] == found[1] != []


@pytest.mark.parametrize("damaged", ["metadata", "commits/0", "offsets/0", "offsets/0 body", "offsets/0 position"])
def test_damaged_progress_starts_over_once(spark, stored_feed, scratch, damaged):
    """Deliberately damaged progress files, made up for the test."""
    store, checkpoint = f"{scratch}/store", f"{scratch}/ck"
    options = dict(transport="parquet", path=stored_feed, pageSize=3)
    resume_feed_ingest(spark, store, checkpoint, visibleRecords=7, **options)
    name, _, part = damaged.partition(" ")
    path = f"{checkpoint}/0/{name}"
    with open(path) as file:
        lines = file.read().split("\n")
    kept = {"": 0, "body": 1, "position": 2}[part]
    with open(path, "w") as file:
        file.write("\n".join([*lines[:kept], "garbage"]))
    checksum = f"{os.path.dirname(path)}/.{os.path.basename(path)}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)
    result = resume_feed_ingest(spark, store, checkpoint, visibleRecords=10, **options)
    assert sorted(r.ingest_seq for r in result.collect()) == list(range(10))
    result = resume_feed_ingest(spark, store, checkpoint, **options)
    assert sorted(r.ingest_seq for r in result.collect()) == list(range(12))
    assert sorted(os.listdir(checkpoint)) == ["0", "1"]
    with open(f"{checkpoint}/1/offsets/1") as file:
        assert '"next": 12' in file.read()


def test_backlog_is_taken_in_saved_steps(spark, stored_feed, scratch):
    store, checkpoint = f"{scratch}/store", f"{scratch}/ck"
    options = dict(transport="parquet", path=stored_feed, pageSize=2, batchPages=2)
    with pytest.raises(Exception, match="made-up failure"):
        resume_feed_ingest(spark, store, checkpoint, retries=0, breaksAt=6, **{**options, "transport": "tests.flaky_transport:BreaksOff"})
    assert sorted(r.ingest_seq for r in read_store(spark, store).collect()) == [0, 1, 2, 3]
    full = resume_feed_ingest(spark, store, checkpoint, **options)
    assert sorted(r.ingest_seq for r in full.collect()) == list(range(12))
    assert sorted(n for n in os.listdir(f"{checkpoint}/0/offsets") if n.isdecimal()) == ["0", "1", "2"]


def test_failed_feed_keeps_the_progress(spark, stored_feed, scratch):
    store, checkpoint = f"{scratch}/store", f"{scratch}/ck"
    resume_feed_ingest(spark, store, checkpoint, transport="parquet", path=stored_feed, pageSize=4, visibleRecords=5)
    with pytest.raises(Exception, match="FeedPageError|could not count"):
        resume_feed_ingest(spark, store, checkpoint, transport="parquet", path=f"{scratch}/absent", retries=0)
    assert os.listdir(checkpoint) == ["0"]


def test_daily_results_accept_any_arrival_order(spark, stored_feed, scratch):
    stream = feed_stream(spark, transport="parquet", path=stored_feed, pageSize=5)
    counts = stream_daily_results(stream, f"{scratch}/daily", f"{scratch}/ck")
    got = {(r.day.isoformat(), r.results): r.records for r in counts.collect()}
    raw = spark.read.parquet(stored_feed)
    want = {}
    for r in raw.collect():
        key = (r.inspection_date[:10], r.results)
        want[key] = want.get(key, 0) + 1
    assert got == want


def test_streaming_publication_equals_batch(spark, stored_feed, scratch):
    city_names, geo = vocabulary(spark), replies(spark, [])
    for visible in (4, 9, None):
        options = dict(transport="parquet", path=stored_feed, pageSize=2)
        if visible is not None:
            options["visibleRecords"] = visible
        table = streaming_clean_append(
            feed_stream(spark, **options), city_names, geo, f"{scratch}/t", f"{scratch}/l", f"{scratch}/ck"
        )
    batch = clean_inspections(spark.read.parquet(stored_feed), city_names, geo)
    assert store_rows(table) == store_rows(batch)
    ids = [r.inspection_id for r in table.collect()]
    assert len(ids) == len(set(ids))
    assert 1003 not in ids  # its first record is out of state; the later copy must not add it


def test_publication_after_a_lost_checkpoint_adds_nothing_twice(spark, stored_feed, scratch):
    city_names, geo = vocabulary(spark), replies(spark, [])
    for checkpoint, visible in (("a", 4), ("a", 9), ("b", 9), ("b", 12)):
        stream = feed_stream(spark, transport="parquet", path=stored_feed, pageSize=5, visibleRecords=visible)
        table = streaming_clean_append(stream, city_names, geo, f"{scratch}/t", f"{scratch}/l", f"{scratch}/{checkpoint}")
    assert store_rows(table) == store_rows(clean_inspections(spark.read.parquet(stored_feed), city_names, geo))


def test_merge_replay_is_idempotent(spark, stored_feed, scratch):
    city_names, geo = vocabulary(spark), replies(spark, [])
    raw = spark.read.parquet(stored_feed)
    first, rest = raw.filter(F.col("ingest_seq") < 6), raw.filter(F.col("ingest_seq") >= 6)
    for epoch, part in ((0, first), (1, rest), (1, rest)):
        merge_feed_slice(part, epoch, f"{scratch}/t", f"{scratch}/l", city_names, geo)
    assert store_rows(read_published(spark, f"{scratch}/t")) == store_rows(clean_inspections(raw, city_names, geo))
    log = {r.epoch: (r.first_seq, r.last_seq, r.records) for r in read_merge_log(spark, f"{scratch}/l").collect()}
    assert log == {0: (0, 5, 6), 1: (6, 11, 6)}


def test_merge_reads_only_the_ids_near_its_own(spark, scratch):
    city_names, geo = vocabulary(spark), replies(spark, [])
    merge = lambda rows, epoch: merge_feed_slice(rows, epoch, f"{scratch}/t", f"{scratch}/l", city_names, geo)
    far = 40 * 32 * 32_768
    assert merge(feed(spark, [{"inspection_id": str(k)} for k in (5, far, far + 1)]), 0) == 3
    stored = glob.glob(f"{scratch}/l-ids/epoch=0/part=*/*.parquet")
    assert len(stored) == 2
    # The bitmap of the small id is deliberately damaged; only a slice with an id near it has to read it.
    damaged = next(path for path in stored if "part=0/" in path)
    with open(damaged, "wb") as file:
        file.write(b"garbage")
    os.remove(f"{os.path.dirname(damaged)}/.{os.path.basename(damaged)}.crc")
    assert merge(feed(spark, [{"inspection_id": str(k)} for k in (far, far + 1, far + 2)]), 1) == 1
    with pytest.raises(Exception, match="parquet"):
        merge(feed(spark, [{"inspection_id": "6"}]), 2)


def test_ids_are_taken_from_a_ledger_without_bitmaps(spark, stored_feed, scratch):
    city_names, geo = vocabulary(spark), replies(spark, [])
    raw = spark.read.parquet(stored_feed)
    merge_feed_slice(raw, 0, f"{scratch}/t", f"{scratch}/l", city_names, geo)
    os.rename(f"{scratch}/l-ids", f"{scratch}/elsewhere")
    assert merge_feed_slice(raw, 1, f"{scratch}/t", f"{scratch}/l", city_names, geo) == 0
