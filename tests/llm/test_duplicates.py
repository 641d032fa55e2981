"""Duplicate detection against plain versions on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from inspectra.llm.exact_duplicates import exact_duplicates
from inspectra.llm.fingerprints import simhash
from inspectra.llm.near_duplicates import near_duplicates
from inspectra.llm.repeated_passages import SHARD_BYTES, remove_repeated_passages
from inspectra.llm.suffix_array import suffix_array


def test_exact_duplicates(odd_docs):
    groups = {}
    for r in odd_docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r.text or ""), []).append((-len(r.text or ""), r.doc_id is None, r.doc_id or 0, r.doc_id))
    want = [(m[3], min(g)[3], len(g), k == 0) for g in groups.values() for k, m in enumerate(sorted(g, key=lambda m: m[:3]))]
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(odd_docs).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert exact_duplicates(odd_docs.limit(0)).count() == 0


def test_near_duplicates_link_all_close_fingerprints(spark):
    rnd = random.Random(2)
    words = [f"w{k}" for k in range(300)]
    texts = []
    for _ in range(40):
        base = rnd.choices(words, k=200)
        texts += [" ".join(base)] + [" ".join([*base[:k], "edit", *base[k:]]) for k in rnd.sample(range(200), 4)]
    marks = np.array([simhash(t.encode(), 4) for t in texts], np.uint64)
    group = list(range(len(texts)))
    for _ in range(10):
        group = [min(group[b] for b in np.flatnonzero(np.bitwise_count(marks ^ m) <= 4)) for m in marks]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {k: (f"{int(marks[k]):016x}", group[k]) for k in range(len(texts))}


def test_near_duplicates_take_odd_rows(odd_docs):
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_suffix_array_equals_plain_sorting():
    rnd = random.Random(3)
    for _ in range(200):
        text = [rnd.randint(1, rnd.choice([1, 2, 20])) for _ in range(rnd.randint(0, 60))] * 2 + [0]
        assert suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("seed_limit", [0, SHARD_BYTES])
def test_repeated_passages(spark, odd_docs, seed_limit):
    rnd = random.Random(4)
    shared = "".join(rnd.choices("abcdefgh ", k=700))
    own = ["".join(rnd.choices("abcdefgh ", k=900)) for _ in range(6)]
    rows = [(100 + k, t[:300] + shared[k * 40 :] + t[300:] if k % 2 else t) for k, t in enumerate(own)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[k : k + 400] for _, t in texts for k in range(len(t) - 399))
    want = []
    for doc_id, text in texts:
        gone = {k + j for k in range(len(text) - 399) if seen[text[k : k + 400]] > 1 for j in range(400)}
        want.append((doc_id, len(gone), bytes(b for k, b in enumerate(text) if k not in gone)))
    found = [(r.doc_id, r.n_removed, bytes(r.kept)) for r in remove_repeated_passages(docs, seed_limit=seed_limit).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
