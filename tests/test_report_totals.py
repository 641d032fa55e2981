"""Report totals added up over slices against the report page of the whole table."""

import shutil

from pyspark.sql import functions as F

from inspectra.plans.dashboard import dashboard_reports
from inspectra.plans.merge import merge_feed_slice, read_published
from inspectra.plans.report_totals import add_slice_totals, page_from_totals, read_totals, slice_changes
from tests.feed_rows import feed, replies, vocabulary


def figures(page):
    return {(r.report, r.item, r.measure): r.value for r in page.collect()}


def test_totals_of_slices_equal_a_recount(spark, scratch):
    results = ["Pass", "Fail", None, "fail ", "No Entry"]
    changes = [
        {"inspection_id": str(k % 50), "results": results[k % 5], "aka_name": f"B{k % 3}", "zip": ["4711", "60601"][k % 2],
         "inspection_type": [" Canvass", "License", "Canvass"][k % 3], "inspection_date": f"20{10 + k % 7}-02-01T00:00:00.000"}
        for k in range(70)
    ]
    raw = feed(spark, changes)
    centroids = spark.createDataFrame([("04711", "X", 1.0, 2.0), ("60601", "Y", 3.0, 4.0)], "zip string, place_name string, latitude double, longitude double")
    pages = [{}]
    for epoch, (start, end) in enumerate([(0, 20), (20, 45), (45, 70)]):
        merge_feed_slice(raw.where(F.col("ingest_seq").between(start, end - 1)), epoch, f"{scratch}/t", f"{scratch}/l", vocabulary(spark), replies(spark, []))
        add_slice_totals(spark, f"{scratch}/t", f"{scratch}/totals", epoch)
        pages.append(figures(dashboard_reports(read_published(spark, f"{scratch}/t"), centroids)))
    # The inspections are gone, so all that follows comes from the stored totals.
    shutil.move(f"{scratch}/t", f"{scratch}/elsewhere")
    assert figures(page_from_totals(read_totals(spark, f"{scratch}/totals", 2), centroids)) == pages[3] != pages[2]
    for epoch in (0, 1):
        changed = {(r.report, r.item, r.measure): (r.old_value, r.new_value) for r in slice_changes(spark, f"{scratch}/totals", epoch, centroids).collect()}
        old, new = pages[epoch], pages[epoch + 1]
        assert changed == {key: (old.get(key), new.get(key)) for key in old.keys() | new.keys() if old.get(key) != new.get(key)}
