"""Violation episodes and word searches against plain versions."""

import datetime as dt
import math
import random
import re
from collections import Counter

import pytest

from inspectra.operators import joins
from inspectra.operators.episodes import violation_episodes
from inspectra.operators.search import search_entries, write_word_index

SCHEMA = "inspection_id long, license_number long, inspection_date date, results string, violation_num_list array<int>"


def plain_episodes(rows):
    found = set()
    kept = [r for r in rows if r[1] is not None and r[2] and (r[3] or "").strip().lower() in ("pass", "pass w/ conditions", "fail")]
    for license_number in {r[1] for r in kept}:
        visits = sorted((r for r in kept if r[1] == license_number), key=lambda r: (r[2], r[0]))
        for code in {c for r in visits for c in r[4] or [] if c is not None}:
            marks = "".join("x" if code in (r[4] or []) else "-" for r in visits)
            for k, run in enumerate(re.finditer("x+", marks), 1):
                first, last = visits[run.start()][2], visits[run.end() - 1][2]
                cleared = visits[run.end()][2] if run.end() < len(visits) else None
                found.add((license_number, code, k, first, last, run.end() - run.start(), cleared, cleared and (cleared - first).days))
    return found


def test_episodes_equal_scanning_each_license(spark):
    rnd = random.Random(1)
    draw = lambda k: (
        k, rnd.choice([7, 7, 7, 7, 8, 9, None]), rnd.choice([None, *[dt.date(2024, 1, 1) + dt.timedelta(rnd.randint(0, 400)) for _ in range(9)]]),
        rnd.choice(["Pass", "Fail ", "PASS w/ conditions", "No Entry", None]), rnd.choice([None, [], [3], [3, 3, 5], [5, None], [3, 5, 9]]),
    )
    rows = [draw(k) for k in rnd.sample(range(1000), 400)]
    found = [tuple(r) for r in violation_episodes(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert set(found) == plain_episodes(rows) and len(found) == len(set(found)) > 50
    assert violation_episodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_episodes_copy_no_rows_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(joins, "sized", lambda df: joins.SizedFrame(df, 10_000_000))
    rows = [(k, k % 3, dt.date(2024, 1, 1 + k), "Fail", [3]) for k in range(9)]
    found = violation_episodes(spark.createDataFrame(rows, SCHEMA))
    assert found.count() == 3
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_entries_are_made_once_for_an_index(spark, scratch):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    entries = spark.createDataFrame([(k, 0, "near sink near") for k in range(7)], "inspection_id long, position int, entry string")
    write_word_index(entries.mapInArrow(count, entries.schema), f"{scratch}/index")
    assert made.value == 7
    stored = spark.read.parquet(f"{scratch}/index/words").where("word = 'near'").collect()
    assert [(r.times, r.n_words) for r in stored] == [(2, 3)] * 7


def test_search_scores(spark, scratch):
    texts = ["3. SINK - dirty sink, near door", "Droppings NEAR the stove", "sinks", "évier near", None, " - ", "near " * 9, "droppings"]
    entries = [(k // 3, k % 3, t) for k, t in enumerate(texts)]
    write_word_index(spark.createDataFrame(entries, "inspection_id long, position int, entry string"), f"{scratch}/index")
    words = {(i, p, t): re.findall(r"[^\W_]+", t.lower()) for i, p, t in entries if t and t.strip(" -")}
    length = sum(map(len, words.values())) / len(words)
    want = {}
    for word in ("sink", "near", "droppings"):
        n = sum(word in own for own in words.values())
        for key, own in words.items():
            if times := Counter(own)[word]:
                weight = math.log(1 + (len(words) - n + 0.5) / (n + 0.5))
                want[key] = want.get(key, 0) + weight * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * len(own) / length))
    found = {tuple(r)[:3]: r.score for r in search_entries(spark, f"{scratch}/index", "Droppings near near SINK").collect()}
    assert found == pytest.approx(want) and len(want) == 5
    assert search_entries(spark, f"{scratch}/index", " - ").count() == 0
