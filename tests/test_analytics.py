"""Report analytics: ranking, sketches and components against brute force; plan shape."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from inspectra.operators.analytics import (
    approx_top_violation_codes,
    approx_distinct_licenses_by_zip,
    fail_rate_by_business,
    filter_inspections,
    inspections_by_year,
    result_distribution,
)
from inspectra.operators.components import connected_components
from inspectra.operators.graph import business_license_components
from inspectra.operators.ranking import global_rank, rank_by_fail_rate
from inspectra.plans import jobs
from inspectra.schema import INSPECTIONS_SCHEMA


def made_up_table(spark, rows):
    """Rows of (id, dba_name, license, zip, date, results) filled out to the table schema."""
    full = []
    for i, name, lic, zip_code, day, result in rows:
        full.append((i, name, name, lic, "Restaurant", "Risk 1 (High)", "1 MAIN ST", "Lakemont", "IL", zip_code, day,
                     "Canvass", result, None, None, None, "restaurant", [""], []))
    return spark.createDataFrame(full, INSPECTIONS_SCHEMA)


def test_rank_is_global_and_ordered(spark):
    rnd = random.Random(7)
    rows = [(f"B{i:03d}", 5 + rnd.randint(0, 3), rnd.choice([0.0, 0.12, 0.5, 0.57, 1.0])) for i in range(200)]
    summary = spark.createDataFrame([(n, t, 0, r) for n, t, r in rows], "dba_name string, total long, fail long, fail_rate double")
    ranked = rank_by_fail_rate(summary.repartition(5), 5, "highest").collect()
    expected = sorted(rows, key=lambda x: (-x[2], x[0]))
    assert [r.dba_name for r in sorted(ranked, key=lambda r: r["rank"])] == [n for n, _, _ in expected]
    assert sorted(r["rank"] for r in ranked) == list(range(1, 201))
    lowest = rank_by_fail_rate(summary, 6, "lowest").collect()
    want = sorted([x for x in rows if x[1] >= 6], key=lambda x: (x[2], x[0]))
    assert [r.dba_name for r in sorted(lowest, key=lambda r: r["rank"])] == [n for n, _, _ in want]


def test_global_rank_empty(spark):
    empty = spark.createDataFrame([], "k long")
    assert global_rank(empty, [F.col("k")]).count() == 0


def test_report_edges(spark):
    import datetime as dt

    table = made_up_table(spark, [
        (1, "A", 1, "4711", dt.date(2012, 1, 1), "Fail"),      # on the cutoff: excluded
        (2, "A", 1, "4711", dt.date(2012, 1, 2), " fail "),
        (3, "A", 1, "4711", None, "Fail"),                     # no date: excluded
        (4, "B", 2, "47601", dt.date(2013, 5, 1), "Pass"),
        (5, "B", 2, "47601", dt.date(2014, 5, 1), None),
        (6, None, 3, None, dt.date(2014, 5, 1), "FAIL"),
    ])
    filtered = filter_inspections(table)
    assert sorted(r.inspection_id for r in filtered.collect()) == [2, 4, 5, 6]
    assert sorted(r.inspection_id for r in filter_inspections(table, "2012-01-01", "4711").collect()) == [2]
    rates = {r.dba_name: (r.total, r.fail, r.fail_rate) for r in fail_rate_by_business(filtered).collect()}
    assert rates == {"A": (1, 1, 1.0), "B": (2, 0, 0.0)}
    years = {r.year: r.inspections for r in inspections_by_year(filtered).collect()}
    assert years == {2013: 1}
    assert inspections_by_year(filtered, []).count() == 0
    dist = {r.result: (r["count"], r.percent) for r in result_distribution(filtered).collect()}
    assert dist == {" fail ": (1, 1 / 3 * 100), "Pass": (1, 1 / 3 * 100), "FAIL": (1, 1 / 3 * 100)}
    nothing = filter_inspections(table, "2030-01-01")
    assert jobs.analytics.max_group_total(fail_rate_by_business(nothing)).first().max_total is None


def test_top_codes_within_one_percent(spark):
    rnd = random.Random(3)
    items = [rnd.choice([1] * 30 + [2] * 20 + [3] * 5 + list(range(10, 400))) for _ in range(20000)]
    df = spark.createDataFrame([([x],) for x in items], "violation_num_list array<int>").repartition(6)
    exact = Counter(items)
    found = approx_top_violation_codes(df, 3).collect()
    assert [r.code for r in found] == [1, 2, 3]
    assert all(abs(r["count"] - exact[r.code]) <= 0.01 * exact[r.code] for r in found)


def test_long_chain_is_one_component(spark):
    """Made-up chain: each neighbouring pair of nodes is linked, in a mixed order."""
    nodes = list(range(1000))
    random.Random(5).shuffle(nodes)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(5000, 5000), (None, 3)], "a long, b long")
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(n, 0) for n in nodes} | {(5000, 5000)}


def test_reports_look_up_no_addresses(spark, data_root):
    plan = jobs.fail_rate_by_business(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "address_key" not in plan


def test_approx_distinct_within_five_percent(spark):
    import datetime as dt

    rows = [(i, f"N{i}", i % 3000, f"{47600 + i % 3}", dt.date(2020, 1, 1), "Pass") for i in range(9000)]
    est = {r.zip: r.licenses for r in approx_distinct_licenses_by_zip(made_up_table(spark, rows)).collect()}
    assert set(est) == {"47600", "47601", "47602"}
    for v in est.values():
        assert abs(v - 1000) <= 50


def brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for lic, name in pairs:
        find(lic)
        if name in by_name:
            parent[find(lic)] = find(by_name[name])
        else:
            by_name[name] = lic
    groups = {}
    for lic in parent:
        groups.setdefault(find(lic), []).append(lic)
    return {lic: (min(g), len(g)) for g in groups.values() for lic in g}


def test_components_against_union_find(spark):
    import datetime as dt

    rnd = random.Random(11)
    pairs = [(rnd.randint(1, 60), f"name{rnd.randint(1, 45)}") for _ in range(80)] + [(999, "solo")]
    rows = [(i, n, lic, "4711", dt.date(2020, 1, 1), "Pass") for i, (lic, n) in enumerate(pairs)]
    rows.append((len(rows), None, 5, "4711", dt.date(2020, 1, 1), "Pass"))  # no name: ignored
    got = {r.license_number: (r.business_id, r.licenses) for r in business_license_components(made_up_table(spark, rows)).collect()}
    assert got == brute_components(pairs)


@pytest.fixture(scope="module")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


def test_cleaning_plan_has_no_python_udf(spark, small_dir):
    plan = jobs.clean_inspections(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_filter_reaches_the_scan(spark, small_dir, scratch, capsys):
    jobs.replace_inspections_table(spark, small_dir, "inspections_plan_check", f"{scratch}/t")
    stored = spark.table("inspections_plan_check")
    capsys.readouterr()
    filter_inspections(stored, "2012-01-01", "4711").select("inspection_id").explain(mode="formatted")
    plan = capsys.readouterr().out
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThan(inspection_date,2012-01-01)" in pushed[0] and "EqualTo(zip,4711)" in pushed[0]
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schema == ["ReadSchema: struct<inspection_id:bigint,zip:string,inspection_date:date>"]


def test_sql_filter_treats_values_as_data(spark, small_dir):
    hostile = "4711' OR '1'='1"  # made-up injection attempt
    assert jobs.sql_filtered_inspections(spark, small_dir, zip_code=hostile).count() == 0


def brute_runs(rows):
    by_license = {}
    for lic, day, i, result in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_license.setdefault(lic, []).append(result.strip().lower() == "fail" if result else False)
    out = {}
    for lic, flags in by_license.items():
        lengths, run = [], 0
        for failed in flags + [False]:
            if failed:
                run += 1
            elif run:
                lengths.append(run)
                run = 0
        if lengths and max(lengths) >= 2:
            out[lic] = (max(lengths), sum(1 for x in lengths if x >= 2))
    return out


@pytest.mark.parametrize("partitions", [1, 3, 13])
def test_repeat_failures_against_brute_force(spark, partitions):
    import datetime as dt

    from inspectra.operators.runs import repeat_failures

    rnd = random.Random(partitions)
    rows = []
    for i in range(600):
        lic = 1 if i % 3 else rnd.randint(2, 30)  # license 1 is a made-up hot facility with most rows
        day = dt.date(2015, 1, 1) + dt.timedelta(days=rnd.randint(0, 400))
        rows.append((lic, day, i, rnd.choice(["Fail", " fail", "Pass", None, "FAIL", "Pass w/ Conditions"])))
    table = made_up_table(spark, [(i, "N", lic, "4711", day, res) for lic, day, i, res in rows])
    got = {r.license_number: (r.longest_run, r.runs) for r in repeat_failures(table, partitions).collect()}
    assert got == brute_runs(rows)


@pytest.mark.parametrize("partitions", [1, 4, 17])
def test_license_status_changes_against_brute_force(spark, partitions):
    import datetime as dt

    from inspectra.operators.runs import license_status_changes

    rnd = random.Random(100 + partitions)
    rows = []
    for i in range(500):
        lic = 7 if i % 4 else rnd.randint(8, 40)  # license 7 is a made-up hot facility with most rows
        day = dt.date(2016, 1, 1) + dt.timedelta(days=rnd.randint(0, 300))
        rows.append((i, lic, day, rnd.choice(["Risk 1 (High)", "Risk 2 (Medium)", "Risk 3 (Low)"])))
    full = [(i, "N", "N", lic, "Restaurant", risk, "1 MAIN ST", "Lakemont", "IL", "4711", day, "Canvass", "Pass",
             None, None, None, "restaurant", [""], []) for i, lic, day, risk in rows]
    table = spark.createDataFrame(full, INSPECTIONS_SCHEMA)
    got = sorted(map(tuple, license_status_changes(table, partitions).collect()))
    want, last = [], {}
    for i, lic, day, risk in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if lic in last and last[lic] != risk:
            want.append((lic, i, day, last[lic], risk))
        last[lic] = risk
    assert got == sorted(want)
