"""Near words and their forms against a comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

from inspectra.llm import spelling_variants as module
from inspectra.llm.spelling_variants import spelling_variants, text_words


def one_change(word, letters="abcdeé"):
    for k in range(len(word) + 1):
        yield from (word[:k] + c + word[k:] for c in letters)
        if k < len(word):
            yield word[:k] + word[k + 1 :]
            yield from (word[:k] + c + word[k + 1 :] for c in letters if c != word[k])


def plain_variants(texts, least_letters, least_count, ratio):
    found = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate({c: c + 32 for c in range(65, 91)})))
    n = {w: c for w, c in found.items() if len(w) >= least_letters and c >= least_count}
    near = {w: {v for v in one_change(w, "abcdeéÉ") if v in n} for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return rows


@pytest.mark.parametrize("common", [1, 30, 50_000])
def test_variants_equal_comparison_of_all_pairs(spark, monkeypatch, common):
    monkeypatch.setattr(module, "COMMON_GRAMS", common)
    rnd = random.Random(common)
    stems = ["".join(rnd.choices("abcdeé", weights=[9, 5, 3, 2, 1, 1], k=rnd.randint(4, 11))) for _ in range(60)]
    words = stems + [v for s in stems[:30] for v in rnd.sample(list(one_change(s)), 12)]
    words += [v for s in words[60:120] for v in rnd.sample(list(one_change(s)), 3)]
    texts = [" ".join(rnd.choices([w.upper(), w], k=int(5 ** rnd.uniform(0.5, 4)))) + ", 7" for w in words] + [None, "", "x1y"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {tuple(r) for r in spelling_variants(docs, 6, 5, 5).collect()}
    want = plain_variants(texts, 6, 5, 5)
    assert found == want
    # Upper-case É stays as it is, so a word may lead to a form over several steps.
    assert len(want) > 300 and any(r[1] not in (None, r[2]) for r in want)


def test_odd_rows(odd_docs):
    found = {r.word: r for r in spelling_variants(odd_docs, 4, 1, 2).collect()}
    assert found["word"].n == 3000 and found["word"].root == "word" and found["word"].form is None
    assert found["same"].n == 4 and found["same"].n_near == 0
    assert spelling_variants(odd_docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    text = "One twö, THREE four. " * 50
    want = [w for words in text_words(text) for w in words]
    monkeypatch.setattr(module, "PART_CHARACTERS", 7)
    assert [w for words in text_words(text) for w in words] == want == ["one", "twö", "three", "four"] * 50
