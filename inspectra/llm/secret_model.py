"""A small character convolutional network, in numpy, that tells secrets from harmless strings."""

from __future__ import annotations

import random
import string
from dataclasses import dataclass

import numpy as np

BEFORE, INSIDE, AFTER = 24, 48, 8
LENGTH = BEFORE + INSIDE + AFTER
WIDTH, FILTERS = 5, 24

# One code for each letter, digit and common sign; 0 is padding and 1 any other character.
_signs = string.ascii_letters + string.digits + " +/_=-.,:;\"'()<>@&?#%\n"
_codes = np.ones(128, np.uint8)
_codes[[ord(c) for c in _signs]] = np.arange(2, 2 + len(_signs))
CODES = 2 + len(_signs)


def windows(text: str, start: int, end: int) -> np.ndarray:
    """The codes of a candidate with its surroundings; a long candidate gives one row for each ``INSIDE`` characters."""
    rows = []
    for at in range(start, end, INSIDE):
        row = np.zeros(LENGTH, np.uint8)
        left, stop = max(at - BEFORE, 0), min(at + INSIDE, end)
        near = text[left : min(stop + AFTER, len(text))]
        points = np.frombuffer(near.encode("utf-32-le"), np.uint32)
        row[BEFORE - (at - left) :][: len(points)] = np.where(points < 128, _codes[np.minimum(points, 127)], 1)
        rows.append(row)
    return np.array(rows)


@dataclass
class SecretModel:
    """Weights, the calibration of the raw score and the threshold for a finding."""

    filters: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    offset: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def _pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = rows.shape[1] - WIDTH + 1
        active = self.bias + sum(self.filters[k][rows[:, k : k + steps]] for k in range(WIDTH))
        active = np.maximum(active, 0)
        inner = active[:, BEFORE : BEFORE + INSIDE - WIDTH + 1]
        return active, np.concatenate((active.max(axis=1), inner.mean(axis=1)), axis=1)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        parts = [self._pooled(rows[k : k + 512])[1] @ self.dense + self.offset for k in range(0, len(rows), 512)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.raw(rows) + self.shift, -50, 50)))


def made_up_findings(count: int, seed: int = 7) -> list[tuple[str, int, int, int]]:
    """Labelled strings in a sentence (text, start, end, label), made up from public credential formats and look-alikes."""
    rng = random.Random(seed)
    pick = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    alnum = string.ascii_letters + string.digits
    vowels, others = "aeiou", "bcdfghklmnprstvw"
    word = lambda parts: "".join(rng.choice(others) + rng.choice(vowels) for _ in range(parts))
    secrets = [
        lambda: pick("0123456789abcdef", 24, 64),
        lambda: pick(alnum, 20, 48),
        lambda: pick(alnum + "+/", 24, 64) + rng.choice(["", "=", "=="]),
        lambda: "ghp_" + pick(alnum, 36, 36),
        lambda: "sk_live_" + pick(alnum, 24, 32),
        lambda: "AKIA" + pick(string.ascii_uppercase + "234567", 16, 16),
    ]
    harmless = [
        lambda: word(rng.randint(8, 14)),
        lambda: word(rng.randint(8, 12)).capitalize(),
        lambda: "_".join(word(rng.randint(2, 4)) for _ in range(3)),
        lambda: "-".join(word(rng.randint(2, 4)) for _ in range(4)) + rng.choice(["", "-2024", "-1"]),
        lambda: "/".join(word(rng.randint(2, 5)) for _ in range(4)),
        lambda: pick(string.digits, 16, 24),
        lambda: f"20{rng.randint(10, 30)}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}-{word(4)}",
        lambda: rng.choice("=-_") * rng.randint(16, 60),
        lambda: word(3).upper() + "_" + word(5).upper() + "_" + word(2).upper(),
    ]
    found = []
    for k in range(count):
        value = rng.choice(secrets if k % 2 else harmless)()
        lead = " ".join(word(rng.randint(1, 4)) for _ in range(5)) + rng.choice([" ", " ", ": ", " = ", ' "', "\n"])
        found.append((lead + value + " " + word(3), len(lead), len(lead) + len(value), k % 2))
    return found


def train(rows: np.ndarray, labels: np.ndarray, least_recall: float = 0.95, epochs: int = 12, seed: int = 7) -> SecretModel:
    """Fit the network, calibrate it on held-out rows and set the highest threshold that keeps ``least_recall`` there."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    held, used = order[: len(rows) // 4], order[len(rows) // 4 :]
    model = SecretModel(rng.normal(0, 0.1, (WIDTH, CODES, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.1, 2 * FILTERS), 0.0)
    weights = [model.filters, model.bias, model.dense, np.zeros(1)]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step, inner_steps = 0, INSIDE - WIDTH + 1
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(used), max(len(used) // 256, 1)):
            x, y = rows[batch], labels[batch]
            model.offset = float(weights[3][0])
            active, pooled = model._pooled(x)
            error = (1 / (1 + np.exp(-np.clip(pooled @ model.dense + model.offset, -50, 50))) - y) / len(y)
            back = error[:, None] * model.dense
            slope = np.zeros_like(active)
            top = active.argmax(axis=1)
            np.put_along_axis(slope, top[:, None], back[:, None, :FILTERS], axis=1)
            slope[:, BEFORE : BEFORE + inner_steps] += back[:, None, FILTERS:] / inner_steps
            slope *= active > 0
            flat = slope.reshape(-1, FILTERS)
            shown = np.eye(CODES)[x]
            kernel = np.stack([shown[:, k : k + active.shape[1]].reshape(-1, CODES).T @ flat for k in range(WIDTH)])
            step += 1
            for w, g, m, s in zip(weights, (kernel, flat.sum(axis=0), pooled.T @ error, np.array([error.sum()])), means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    model.offset = float(weights[3][0])
    _calibrate(model, model.raw(rows[held]), labels[held])
    scores = np.sort(model.probability(rows[held])[labels[held] == 1])
    model.threshold = float(scores[int((1 - least_recall) * len(scores))]) if len(scores) else 0.5
    return model


def _calibrate(model: SecretModel, raw: np.ndarray, labels: np.ndarray) -> None:
    """Fit the logistic curve that turns raw scores into probabilities (with softened labels, so it stays finite)."""
    hits = labels.sum()
    goal = np.where(labels == 1, (hits + 1) / (hits + 2), 1 / (len(labels) - hits + 2))
    scale, shift = 1.0, 0.0
    for _ in range(300):
        miss = 1 / (1 + np.exp(-np.clip(scale * raw + shift, -50, 50))) - goal
        scale -= 0.05 * float((miss * raw).mean())
        shift -= 0.05 * float(miss.mean())
    model.scale, model.shift = scale, shift
