"""Toxicity scores from the nearest labelled examples by TF-IDF cosine."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.llm.ragged import row_slices
from inspectra.llm.tables import keyed_texts, with_id
from inspectra.session import cut_lineage

WORD = re.compile(r"[^\W\d_]+")
STEM = 5


def _words(text: str) -> list[str]:
    """Lower-case words, and the stems (first letters, marked by a star) of longer ones."""
    words = WORD.findall(text.lower())
    return words + [f"{w[:STEM]}*" for w in words if len(w) > STEM]


class ExampleIndex:
    """An inverted index over example vectors, with the largest weight of each term in each block of examples.

    A search visits blocks in the order of their bounds and stops when no
    further block can hold a nearer example, so its results are exact.
    """

    BLOCK = 64

    def __init__(self, vectors: list[dict[int, float]], terms: int):
        self.blocks = -(-len(vectors) // self.BLOCK)
        self._limits = np.zeros((terms, self.blocks))
        postings: list[list[tuple[int, float]]] = [[] for _ in range(terms)]
        for example, vector in enumerate(vectors):
            for term, weight in vector.items():
                postings[term].append((example, weight))
        self._examples = [np.array([e for e, _ in p], np.int64) for p in postings]
        self._weights = [np.array([w for _, w in p]) for p in postings]
        edges = np.arange(self.blocks + 1) * self.BLOCK
        self._bounds = [np.searchsorted(e, edges) for e in self._examples]
        for term, (examples, weights) in enumerate(zip(self._examples, self._weights, strict=True)):
            np.maximum.at(self._limits[term], examples // self.BLOCK, weights)

    def nearest(self, vector: dict[int, float], count: int) -> list[tuple[float, int]]:
        """The ``count`` examples with the largest positive cosine, largest first; ties go to the earlier example."""
        terms = list(vector)
        limits = np.array(list(vector.values())) @ self._limits[terms]
        best: list[tuple[float, int]] = []
        for block in np.argsort(-limits, kind="stable").tolist():
            if limits[block] <= 0 or len(best) == count and limits[block] < -best[-1][0] - 1e-12:
                break
            scores = np.zeros(self.BLOCK)
            for term, weight in vector.items():
                start, end = self._bounds[term][block : block + 2]
                scores[self._examples[term][start:end] - block * self.BLOCK] += weight * self._weights[term][start:end]
            found = np.flatnonzero(scores > 0)
            best = sorted(best + [(-s, block * self.BLOCK + k) for s, k in zip(scores[found].tolist(), found.tolist(), strict=True)])[:count]
        return [(-score, example) for score, example in best]


class NeighbourModel:
    """Votes of the nearest examples, weighted by similarity and drawn towards the rate among texts without telling words."""

    def __init__(self, vocabulary: dict[str, float], examples: list[tuple[str, int, dict[str, int]]], neighbours: int):
        self.terms = {word: k for k, word in enumerate(vocabulary)}
        self._rarity = np.array(list(vocabulary.values()))
        self.neighbours = neighbours
        vectors = [(name, label, self._vector(counts)) for name, label, counts in examples]
        silent = [label for _, label, vector in vectors if not vector]
        self.base = (sum(silent) + 0.5) / (len(silent) + 10)
        telling = [v for v in vectors if v[2]]
        self.names, self.labels = [v[0] for v in telling], [v[1] for v in telling]
        self.index = ExampleIndex([v[2] for v in telling], len(self.terms))

    def _vector(self, counts: dict[str, int]) -> dict[int, float]:
        raw = {self.terms[w]: (1 + math.log(n)) * self._rarity[self.terms[w]] for w, n in counts.items() if w in self.terms}
        size = math.sqrt(sum(x * x for x in raw.values()))
        return {term: x / size for term, x in raw.items()} if size else {}

    def score(self, text: str) -> tuple[float, list[str]]:
        """The probability of the label, and the names of the examples that weighed most."""
        vector = self._vector(Counter(w for w in _words(text) if w in self.terms))
        near = self.index.nearest(vector, self.neighbours) if vector else []
        votes = sum(s * self.labels[e] for s, e in near)
        return (votes + self.base) / (sum(s for s, _ in near) + 1), [self.names[e] for _, e in near[:3]]


def fit_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_examples: int = 10_000,
    max_words: int = 2_000,
    neighbours: int = 15,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> NeighbourModel:
    """Index at most ``max_examples`` labelled texts (those with the smallest id hashes) by at most ``max_words`` telling words.

    A word tells if at least 5 examples have it and its presence goes with the
    label (chi-squared of 20 or more, and 1 percent of the number of examples).
    Ids with several labels take the largest. Rows without id or label are ignored.
    """
    chosen = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label"))
    chosen = chosen.dropna().groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = keyed_texts(docs, id_column, text_column).join(F.broadcast(chosen), "doc_id")

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches, "text"):
            found = [list(Counter(_words(t or "")).items()) for t in rows.column("text").to_pylist()]
            yield pa.record_batch([rows.column("doc_id").cast(pa.string()), rows.column("label"), pa.array(found, pa.map_(pa.string(), pa.int32()))], ["name", "label", "words"])

    counted = cut_lineage(texts.mapInArrow(count_words, "name string, label int, words map<string,int>"), "examples")
    total, positive = counted.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    held = counted.select("label", F.explode(F.map_keys("words")).alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("hits"))
    gap = F.col("hits") * total - F.col("n") * positive
    spread = F.col("n") * (total - F.col("n")).cast("double") * positive * (total - positive)
    telling = held.where("n >= 5").withColumn("chi", gap.cast("double") * gap * total / F.nullif(spread, F.lit(0.0)))
    telling = telling.where(F.col("chi") >= max(20, total / 100)).orderBy(F.desc("chi"), "word").limit(max_words).collect()
    vocabulary = {r.word: math.log(1 + total / r.n) for r in telling}
    known = F.array(*[F.lit(w) for w in vocabulary]).cast("array<string>")
    rows = counted.select("name", "label", F.map_filter("words", lambda word, _: F.array_contains(known, word)).alias("words"))
    examples = [(r.name, r.label, r.words) for r in rows.collect()]
    return NeighbourModel(vocabulary, sorted(examples, key=lambda e: (e[0], e[1], sorted(e[2].items()))), neighbours)


def toxicity_scores(docs: DataFrame, model: NeighbourModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples) of every row; only the text is scored.

    Null and empty texts, and texts without telling words, get the rate of the
    label among such examples.
    """
    texts = keyed_texts(docs, id_column, text_column)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches, "text"):
            found = [model.score(text or "") for text in rows.column("text").to_pylist()]
            columns = [pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.string()))]
            yield pa.record_batch([rows.column("doc_id"), *columns], ["doc_id", "score", "evidence"])

    return texts.mapInArrow(score, with_id(texts, "score double, evidence array<string>"))
