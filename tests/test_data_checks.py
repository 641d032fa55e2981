"""Column dependencies and value drift against plain counting."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from inspectra.operators import dependencies
from inspectra.operators.dependencies import column_dependencies
from inspectra.operators.drift import daily_value_counts, value_drift

COLUMNS = ["a", "b", "c", "d"]


def plain_rules(rows, share):
    found, broken_rows = {}, {}
    for dependent in COLUMNS:
        for size in range(3):
            for chosen in combinations([c for c in COLUMNS if c != dependent], size):
                groups = defaultdict(list)
                for r in rows:
                    groups[tuple(r[c] for c in chosen)].append(r)
                groups = [g for g in groups.values() if len(g) > 1 or not chosen]
                usual = [min(Counter(r[dependent] for r in g).items(), key=lambda v: (-v[1], v[0] is None, str(v[0])))[0] for g in groups]
                broken = [(r["id"], u) for g, u in zip(groups, usual, strict=True) for r in g if r[dependent] != u]
                tested = sum(map(len, groups))
                smaller = any((set(s) < set(chosen)) for s, d in found if d == dependent)
                if tested and len(broken) <= share * tested and not smaller:
                    found[chosen, dependent] = (tested, len(broken))
                    broken_rows[chosen, dependent] = broken
    rules = {(",".join(s), d, *n) for (s, d), n in found.items()}
    return rules, {(i, ",".join(s), d, None if u is None else str(u)) for (s, d), b in broken_rows.items() for i, u in b}


@pytest.mark.parametrize("share", [0.0, 0.05, 0.3])
def test_rules_equal_plain_counting(spark, share):
    rnd = random.Random(2)
    rows = []
    for k in range(300):
        a, b = rnd.choice([None, 1, 2, 3, 4, 5, 6]), rnd.choice(["", "x", "y", None, "1"])
        c = f"{a}" if rnd.random() < 0.97 else "odd"
        rows.append({"id": k, "a": a, "b": b, "c": c, "d": f"{b}{c}" if rnd.random() < 0.98 else None})
    df = spark.createDataFrame([(*r.values(), "x") for r in rows], "id long, a long, b string, c string, d string, n string")
    rules, breaking = column_dependencies(df.drop("n"), COLUMNS, share)
    want, want_broken = plain_rules(rows, share)
    assert {tuple(r) for r in rules.collect()} == want and (want or not share)
    assert {(r.id, r.determinants, r.dependent, r.usual) for r in breaking.collect()} == want_broken


def test_distinct_rows_are_counted_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "ROWS_AT_ONCE", 10)
    rows = spark.createDataFrame([(k, k // 2, str(k // 4)) for k in range(200)], "id long, a long, b string").coalesce(1)
    shares = []
    monkeypatch.setattr(dependencies, "spread", lambda df, least: shares.append(least) or df.repartition(least))
    rules, breaking = column_dependencies(rows, ["a", "b"], 0.0)
    assert [tuple(r) for r in rules.collect()] == [("a", "b", 200, 0)] and breaking.count() == 0
    assert shares == [10]


def test_no_rules_without_rows(spark):
    rules, breaking = column_dependencies(spark.createDataFrame([], "a long, b string"), ["a", "b"])
    assert rules.count() == 0 and breaking.count() == 0


def test_drift_equals_plain_shares(spark):
    rnd = random.Random(5)
    rows = [(dt.datetime(2026, 1, day, rnd.choice([0, 23]), 59, tzinfo=dt.timezone.utc), *(rnd.choice([None, "", "a", "b", f"new {day}"][day % 2 :]) for _ in range(2))) for day in (1, 2, 2, 5, 5, 5) for _ in range(20)]
    df = spark.createDataFrame(rows, "fetched_at timestamp, x string, y string")
    found = {(r.day, r.column): tuple(r)[2:] for r in value_drift(daily_value_counts(df, ["x", "y"])).collect()}
    days = sorted({r[0].date() for r in rows})
    assert found.keys() == {(day, c) for day in days[1:] for c in "xy"}
    for (day, column), figures in found.items():
        k = "xy".index(column) + 1
        now, before = ([r[k] for r in rows if (r[0].date() == day if same else r[0].date() < day)] for same in (True, False))
        shares = [{v: values.count(v) / len(values) for v in values} for values in (now, before)]
        new = [v for v in now if v is not None and v not in before]
        drift = sum(abs(shares[0].get(v, 0) - shares[1].get(v, 0)) for v in {*now, *before}) / 2
        assert figures == pytest.approx((len(now), shares[0].get(None, 0), shares[1].get(None, 0), len(set(new)), len(new), drift))
