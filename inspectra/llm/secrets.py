"""Finding credentials in whole texts: patterns for known forms, a trained model for the rest."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.llm.ragged import row_slices
from inspectra.llm.secret_model import SecretModel, made_up_findings, train, windows
from inspectra.llm.tables import keyed_texts, with_id

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
# For these two, a run too short to count cannot hide a longer match, so the pattern asks for the length.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
LEAST_ASSIGNED = 8
TOKEN_PREFIX = re.compile(r"gh[opsur]_|github_pat_|glpat-|[spr]k_(live|test)_|sk-|xox[abeprs]-|AIza|npm_|hf_|eyJ")
CHANGE = re.compile(r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])")


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of credentials in known forms, in the order of the text."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Long unbroken strings that no known form covers."""
    return [m.span() for m in CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for a, _, b in known)]


def _may_be_secret(value: str) -> bool:
    """Whether a string has a known token prefix, or changes between small letters, capitals and digits as random ones do."""
    return bool(TOKEN_PREFIX.match(value)) or 4 * len(CHANGE.findall(value)) >= len(value)


def all_secrets(texts: list[str | None], model: SecretModel) -> list[list[tuple[int, int, int]]]:
    """The credentials of every text; the model scores every candidate with its surroundings."""
    found = [known_secrets(text or "") for text in texts]
    spans = [(k, start, end) for k, text in enumerate(texts) for start, end in _candidates(text or "", found[k])]
    for begin in range(0, len(spans), 4096):
        part = spans[begin : begin + 4096]
        rows = [windows(texts[k], start, end) for k, start, end in part]
        scores = model.probability(np.concatenate(rows))
        firsts = np.cumsum([0, *(len(r) for r in rows[:-1])])
        for (k, start, end), score in zip(part, np.maximum.reduceat(scores, firsts), strict=True):
            if score >= model.threshold:
                found[k].append((start, 3, end))
    return [sorted(x) for x in found]


def fit_secret_model(docs: DataFrame, text_column: str = "text", sample_rows: int = 2000, made_up: int = 4000) -> SecretModel:
    """Train on labelled findings: made-up credentials and look-alikes, and strings from at most ``sample_rows`` texts.

    In the sampled texts, what a known form matches is a secret and other long
    strings are not, except those that look random or like a token: they teach nothing. The sample is the rows with the smallest hashes, so it is
    the same on every run.
    """
    examples = made_up_findings(made_up)

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches, "text"):
            near, labels = [], []
            for text in rows.column("text").to_pylist():
                known = known_secrets(text)
                harmless = [(a, b) for a, b in _candidates(text, known) if not _may_be_secret(text[a:b])]
                for spans, is_secret in (([(a, b) for a, _, b in known], 1), (harmless, 0)):
                    for start, end in spans[:20]:
                        near.append(windows(text, start, end)[0].tobytes())
                        labels.append(is_secret)
            yield pa.record_batch([pa.array(near, pa.binary()), pa.array(labels, pa.int32())], ["near", "label"])

    texts = docs.select(F.col(text_column).alias("text")).where(F.length("text") > 0)
    keys = texts.select(F.xxhash64("text").alias("key")).orderBy("key").limit(sample_rows)
    bound = keys.agg(F.max("key")).first()[0]
    labelled = []
    if bound is not None:
        sampled = texts.where(F.xxhash64("text") <= bound).dropDuplicates()
        labelled = sampled.mapInArrow(label, "near binary, label int").orderBy("near").limit(4 * sample_rows).collect()
    rows = [windows(text, start, end)[:1] for text, start, end, _ in examples]
    rows += [np.frombuffer(bytes(r.near), np.uint8)[None] for r in labelled]
    labels = np.array([e[3] for e in examples] + [r.label for r in labelled])
    return train(np.concatenate(rows), labels)


def find_secrets(docs: DataFrame, model: SecretModel | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``findings`` (``kind``, ``start``, ``end`` in characters, end exclusive) of every row of ``docs``.

    Findings are in the order of their start, then of KINDS. Known forms are
    assigned passwords and tokens, access keys and long hexadecimal strings; kind
    ``model`` marks other strings that the trained model takes for secrets. Null
    and empty texts have no findings.
    """
    model = model or fit_secret_model(docs, text_column)
    texts = keyed_texts(docs, id_column, text_column)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches, "text"):
            found = all_secrets(rows.column("text").to_pylist(), model)
            listed = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in x] for x in found]
            yield pa.record_batch([rows.column("doc_id"), pa.array(listed, spans)], ["doc_id", "findings"])

    return texts.mapInArrow(scan, with_id(texts, "findings array<struct<kind:string,start:int,end:int>>"))


def redacted(text: Column, model: SecretModel, mark: str = "[secret]") -> Column:
    """``text`` with every finding replaced by ``mark``; nulls stay null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        out = []
        values = texts.tolist()
        for text, found in zip(values, all_secrets(values, model), strict=True):
            parts, at = [], 0
            for start, _, end in found:
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if found else text)
        return pd.Series(out, dtype=object)

    return redact(text)
