"""Business status, risk, neighbours, violation pairs, versions and the report page on small, made-up rows."""

import datetime as dt
import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from inspectra.operators import businesses
from inspectra.operators.history import VERSIONED_FIELDS, inspection_versions
from inspectra.plans import jobs
from inspectra.plans.dashboard import dashboard_reports
from inspectra.schema import INSPECTIONS_SCHEMA
from inspectra.streaming.business_status import STATUS_COLUMNS, read_business_status, update_business_status
from tests.feed_rows import EXAMPLE

DAY = dt.date(2024, 5, 1)
# A made-up inspection; each case changes a few fields.
INSPECTION = dict.fromkeys(INSPECTIONS_SCHEMA.fieldNames()) | {
    "inspection_id": 1, "dba_name": "A", "license_number": 1, "inspection_date": DAY, "results": "Pass", "zip": "60601",
    "inspection_type": "Canvass",
}


def inspections(spark, changes):
    rows = [{**INSPECTION, "inspection_id": k, **change} for k, change in enumerate(changes)]
    return spark.createDataFrame([tuple(r[c] for c in INSPECTIONS_SCHEMA.fieldNames()) for r in rows], INSPECTIONS_SCHEMA)


def test_latest_inspection_is_one_whole_row(spark):
    table = inspections(spark, [
        {"results": "Fail"},
        {"results": None, "zip": None},                                     # same day, greater id: wins with its nulls
        {"inspection_date": DAY - dt.timedelta(1)},
        {"license_number": 2, "inspection_date": None},
        {"license_number": None},
    ])
    rows = businesses.latest_inspections(table).collect()
    assert [(r.license_number, r.inspection_id, r.results, r.zip) for r in rows] == [(1, 1, None, None)]


def test_failure_risk_uses_only_what_came_before(spark):
    before, after = dt.date(2024, 12, 31), dt.date(2025, 1, 1)
    learned = [{"license_number": k, "inspection_date": before, "results": "Fail" if k == 1 else "Pass"} for k in (1, 2) for _ in range(5)]
    scored = [{"license_number": k, "inspection_date": after, "results": r} for k, r in ((1, " FAIL "), (2, None), (3, "Pass"))]
    rows = {r.license_number: r for r in businesses.failure_risk(inspections(spark, learned + scored)).collect()}
    assert {k: r.failed for k, r in rows.items()} == {1: True, 2: False, 3: False}
    assert [rows[k].probability for k in (1, 2, 3)] == pytest.approx([10 / 15, 5 / 15, 0.5])
    changed = [{**s, "results": "Out"} for s in scored]
    again = {r.license_number: r.probability for r in businesses.failure_risk(inspections(spark, learned + changed)).collect()}
    assert again == {k: r.probability for k, r in rows.items()}
    assert [r.probability for r in businesses.failure_risk(inspections(spark, scored)).collect()] == [None] * 3


def _metres(a, b):
    (la, oa), (lb, ob) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_failing_neighbours_match_brute_force(spark):
    rnd = random.Random(3)
    spots = [(41.88 + rnd.uniform(-0.01, 0.01), -87.63 + rnd.uniform(-0.01, 0.01)) for _ in range(60)]
    spots += spots[:5] + [(10.0, 179.999), (10.0, -179.999), (90.0, 0.0), (90.0, 120.0), (-41.0, 5.0)]
    failed = [rnd.random() < 0.4 for _ in spots]
    changes = [{"license_number": k, "latitude": p[0], "longitude": p[1], "results": "Fail" if f else "Pass"} for k, (p, f) in enumerate(zip(spots, failed))]
    invalid = [{"license_number": 900 + k, "latitude": v, "longitude": 0.0} for k, v in enumerate((None, float("nan"), 90.5))]
    found = {r.license_number: (r.neighbours, r.failing) for r in businesses.failing_neighbours(inspections(spark, changes + invalid)).collect()}
    near = {k: [j for j, q in enumerate(spots) if j != k and _metres(p, q) <= 500] for k, p in enumerate(spots)}
    assert found == {k: (len(others), sum(failed[j] for j in others)) for k, others in near.items()}


def test_violation_pairs_match_brute_force(spark):
    rnd = random.Random(5)
    lists = [[rnd.choice([1, 2, 3, 4, 5, None]) for _ in range(rnd.randint(0, 5))] for _ in range(80)] + [None, [None]]
    sets = [s for s in ({c for c in codes or [] if c is not None} for codes in lists) if s]
    found = {(r.code, r.other): r for r in businesses.violation_pairs(inspections(spark, [{"violation_num_list": x} for x in lists])).collect()}
    expected = {p for s in sets for a, b in combinations(s, 2) for p in ((a, b), (b, a))}
    assert set(found) == expected
    count = lambda *codes: sum(set(codes) <= s for s in sets)
    for (a, b), row in found.items():
        assert row.together == count(a, b)
        assert row.confidence == pytest.approx(count(a, b) / count(a))
        assert row.lift == pytest.approx(row.confidence / (count(b) / len(sets)))
        assert row.lift == found[b, a].lift


@pytest.mark.parametrize("partitions", [1, 7])
def test_versions_match_a_scan(spark, partitions):
    rnd = random.Random(11)
    start = dt.datetime(2024, 1, 1)
    records = []
    for seq in range(150):
        # One id has most of the records, so it spans several partitions.
        key = rnd.choice(["7", "7.0", "7", "7", "8", "9", None, "x"])
        records.append({**EXAMPLE, "inspection_id": key, "results": rnd.choice(["Pass", "Fail", None]), "zip": rnd.choice(["1", "1", "2"]),
                        "ingest_seq": seq, "fetched_at": start + dt.timedelta(minutes=seq)})
    expected, previous = [], {}
    for record in records:
        if record["inspection_id"] in (None, "x"):
            continue
        key = int(float(record["inspection_id"]))
        last = previous.get(key)
        changed = [f for f in VERSIONED_FIELDS if last and last[f] != record[f]]
        if last is None or changed:
            expected.append([key, 1 + sum(e[0] == key for e in expected), record["ingest_seq"], changed, record["fetched_at"]])
        previous[key] = record
    names = ["ingest_seq", "fetched_at", "inspection_id", *VERSIONED_FIELDS]
    ddl = "ingest_seq long, fetched_at timestamp, " + ", ".join(f"{n} string" for n in names[2:])
    feed = spark.createDataFrame([tuple(r[n] for n in names) for r in rnd.sample(records, len(records))], ddl)
    rows = sorted(inspection_versions(feed, partitions).collect())
    assert [[r.inspection_id, r.version, r.ingest_seq, r.changed, r.valid_from] for r in rows] == sorted(expected)
    for row, after in zip(rows, rows[1:] + [None]):
        assert row.valid_to == (after.valid_from if after and after.inspection_id == row.inspection_id else None)


def test_report_page_covers_exactly_the_selection(spark):
    table = inspections(spark, [
        {"results": "Fail", "zip": "4711"}, *[{"results": "Pass", "zip": "4711"}] * 7,
        {"results": "Odd", "zip": "60601", "inspection_type": " Canvass "}, {"results": None, "zip": "60601"},
        {"results": "Lost", "zip": "99999"}, {"inspection_date": dt.date(2012, 1, 1), "results": "Old"},
    ])
    centroids = spark.createDataFrame(
        [("04711", "P", 1.0, 2.0), ("60601", "Q", 3.0, 4.0), ("99999", "R", None, 4.0)], "zip string, place_name string, latitude double, longitude double"
    )
    page = lambda *choice: {(r.report, r.item, r.measure): r.value for r in dashboard_reports(table, centroids, *choice).collect()}
    found = page("2012-01-01", "4711")
    assert found == {
        ("year", "2024", "inspections"): 8, ("business", "A", "total"): 8, ("business", "A", "fail"): 1, ("business", "A", "fail_rate"): 0.12,
        ("business", "A", "rank"): 1, ("result", "Fail", "count"): 1, ("result", "Fail", "percent"): 12.5, ("result", "Pass", "count"): 7,
        ("result", "Pass", "percent"): 87.5, ("type", "Canvass", "count"): 8, ("map", "04711", "total_inspections"): 8,
        ("map", "04711", "latitude"): 1, ("map", "04711", "longitude"): 2, ("map", "04711", "percent Fail"): 12.5, ("map", "04711", "percent Pass"): 87.5,
    }
    everything = page()
    assert {k[2]: v for k, v in everything.items() if k[:2] == ("map", "60601")} == {
        "total_inspections": 1, "latitude": 3, "longitude": 4, "percent Odd": 100, "percent Fail": 0, "percent Pass": 0
    }
    assert page("2030-01-01") == {}


def test_status_ignores_late_inspections_and_catches_up(spark, scratch):
    table, status = f"{scratch}/table", f"{scratch}/status"

    def publish(epoch, changes):
        inspections(spark, changes).withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").partitionBy("epoch").parquet(table)

    state = lambda: {r.license_number: (r.inspection_date, r.results) for r in read_business_status(spark, status).collect()}
    assert state() == {}
    publish(0, [{"results": "Fail"}])
    update_business_status(spark, status, table, 0)
    # Epoch 1 was published, but the run stopped before its status was written.
    publish(1, [{"license_number": 2}])
    publish(2, [{"inspection_date": DAY - dt.timedelta(900)}])
    for _ in range(2):
        update_business_status(spark, status, table, 2)
        assert state() == {1: (DAY, "Fail"), 2: (DAY, "Pass")}


def test_streamed_status_equals_the_batch_result(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    latest = businesses.latest_inspections(jobs.clean_inspections(spark, folder)).select(*STATUS_COLUMNS)
    for _ in range(2):
        streamed = jobs.stream_business_status(spark, folder, base=f"{scratch}/status")
        assert sorted(map(repr, streamed.collect())) == sorted(map(repr, latest.collect()))
