"""Similar names and standard names against a comparison of all pairs."""

import random

import pytest

from inspectra.operators import similar_names as module
from inspectra.operators.similar_names import similar_names, similar_texts, standard_names


def common_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = next_row(row, x, b)
    return row[-1]


def next_row(before, letter, text):
    row = [0]
    for k, other in enumerate(text):
        row.append(before[k] + 1 if letter == other else max(before[k + 1], row[k]))
    return row


def score(a, b):
    a, b = a.upper().lower().strip(), b.upper().lower().strip()
    return 200.0 * common_length(a, b) / (len(a) + len(b)) if a or b else 0.0


def made_up_names(rnd, count):
    words = ["CAFÉ", "PIZZA", "GRILL", "THE", "JOE'S", "TACO", "NO. 12", "MARKET", "日本", "DELI", "ß-BAR"]
    names = {" ".join(rnd.choices(words, k=rnd.randint(1, 4))) for _ in range(count)}
    for name in sorted(names)[: count // 2]:
        letters = list(name)
        letters[rnd.randrange(len(letters))] = rnd.choice(["", "X", " ", "SS"])
        names.add("".join(letters))
    return sorted(names | {" ", "", "PIZZA", "PIZZA ", " pizza", "A" * 70 + "B" * 70, "A" * 69 + "B" * 75, "AB" * 120, "BA" * 119})


@pytest.mark.parametrize("threshold", [80, 55.5, 100])
def test_similar_names_equal_comparison_of_all_pairs(spark, monkeypatch, threshold):
    monkeypatch.setattr(module, "BLOCK_NAMES", 50)
    names = made_up_names(random.Random(7), 250)
    rows = spark.createDataFrame([(n, 1) for n in [*names, None]], "name string, score int")
    want = {(a, b, s) for k, a in enumerate(names) for b in names[k + 1 :] if (s := score(a, b)) >= threshold}
    assert {tuple(r) for r in similar_names(rows, threshold).collect()} == want
    assert len(want) >= 3 and similar_names(rows.limit(0), threshold).count() == 0


def test_most_pairs_are_ruled_out_by_their_letters():
    rnd = random.Random(8)
    texts = ["".join(rnd.choices("abcdefghijklmnopqrst", k=rnd.randint(10, 25))) for _ in range(300)]
    *_, scored = similar_texts(texts, texts, 80, same=True)
    assert scored < 0.01 * 300 * 299 / 2


def test_letters_are_counted_in_small_numbers():
    texts = ["a" * n for n in (2, 254, 255, 256, 300)]
    for left, right in ((texts[:2], texts[:2]), (texts[2:4], texts[:4]), (texts[3:], texts[3:])):
        found = zip(*similar_texts(left, right, 1.0)[:3], strict=True)
        want = {(a, b): 200 * min(len(x), len(y)) / (len(x) + len(y)) for a, x in enumerate(left) for b, y in enumerate(right)}
        assert {(a, b): s for a, b, s in found} == pytest.approx({k: v for k, v in want.items() if v >= 1})


def test_threshold_must_be_a_share(spark):
    with pytest.raises(ValueError):
        similar_names(spark.createDataFrame([("a",)], "name string"), 0)


def test_standard_names_equal_taking_names_in_turn(spark):
    rnd = random.Random(9)
    totals = {n: rnd.choice([1, 2, 2, 5, 40]) for n in made_up_names(rnd, 150)}
    standards, want = [], {}
    for name in sorted(totals, key=lambda n: (-totals[n], n)):
        near = [(-score(name, s), k) for k, s in enumerate(standards) if score(name, s) >= 75]
        want[name] = standards[min(near)[1]] if near else name
        if not near:
            standards.append(name)
    found = standard_names(spark.createDataFrame(list(totals.items()), "name string, total long"), 75).collect()
    assert {r.name: r.standard for r in found} == want and len(found) == len(want) > len(standards)
