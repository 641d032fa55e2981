"""Suffix arrays by induced sorting, in numpy.

The scan that induces the order of one kind of suffix from the other runs
bucket by bucket: all suffixes of a bucket hand on their predecessors at once.
"""

from __future__ import annotations

import numpy as np


def _falls_and_rises(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one (the last suffix counts as such)."""
    change = np.flatnonzero(text[:-1] != text[1:])
    runs = np.diff(np.concatenate(([-1], change)))
    return np.append(np.repeat(text[change] < text[change + 1], runs), np.ones(len(text) - runs.sum(), bool))


def _places(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by symbol, and each element's place among those of its symbol."""
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    first = np.searchsorted(ordered, ordered)
    return order, np.arange(len(order)) - first


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes, from that of the leftmost-smaller ones."""
    sizes = np.bincount(text)
    stops = np.cumsum(sizes)
    begins = stops - sizes
    result = np.full(len(text), -1, np.int32)
    edges = np.searchsorted(text[leftmost], np.arange(len(sizes) + 1))
    heads = begins.copy()

    def hand_on_larger(current: np.ndarray) -> None:
        before = current[current > 0] - 1
        before = before[~smaller[before]]
        if len(before):
            order, place = _places(text[before])
            before = before[order]
            result[heads[text[before]] + place] = before
            heads[:] += np.bincount(text[before], minlength=len(heads))

    for symbol in range(len(sizes)):
        done = begins[symbol]
        while done < heads[symbol]:
            current = result[done : heads[symbol]]
            done = heads[symbol]
            hand_on_larger(current)
        if edges[symbol] < edges[symbol + 1]:
            hand_on_larger(leftmost[edges[symbol] : edges[symbol + 1]])

    tails = stops.copy()
    result[0] = len(text) - 1
    tails[0] = 0

    def hand_on_smaller(current: np.ndarray) -> None:
        before = current[current > 0] - 1
        before = before[smaller[before]]
        if len(before):
            order, place = _places(text[before])
            before = before[order]
            result[tails[text[before]] - 1 - place] = before
            tails[:] -= np.bincount(text[before], minlength=len(tails))

    for symbol in range(len(sizes) - 1, -1, -1):
        done = stops[symbol]
        while tails[symbol] < done:
            current = result[tails[symbol] : done][::-1]
            done = tails[symbol]
            hand_on_smaller(current)
        hand_on_smaller(result[begins[symbol] : heads[symbol]][::-1])
    return result


def _names(text: np.ndarray, positions: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Number the substrings between leftmost-smaller positions so that equal ones share a number, in order."""
    length = np.zeros(len(text), np.int32)
    length[positions] = np.append(np.diff(positions), 0) + 1
    left, right = ordered[:-1], ordered[1:]
    new = length[left] != length[right]
    open_pairs = np.flatnonzero(~new)
    step = 0
    while len(open_pairs):
        differ = text[left[open_pairs] + step] != text[right[open_pairs] + step]
        new[open_pairs[differ]] = True
        step += 1
        open_pairs = open_pairs[~differ & (length[left[open_pairs]] > step)]
    names = np.zeros(len(text), np.int64)
    names[ordered] = np.append(0, np.cumsum(new))
    return names[positions]


def _sort_names(names: np.ndarray, span: int = 1) -> np.ndarray:
    """The order of the suffixes of a string of names, by recursion on pairs of names ``span`` apart.

    Names stand for few equal substrings each, so there are too many buckets to
    induce this order as well; pairing halves what is left to settle per level.
    """
    count = len(names)
    sizes = np.bincount(names)
    if sizes.max(initial=0) <= 1:
        return np.argsort(names)
    unsettled = np.flatnonzero(sizes[names] > 1)
    after = np.where(unsettled + span < count, names[np.minimum(unsettled + span, count - 1)] + 1, 0)
    keys = names[unsettled] * (int(names.max()) + 2) + after
    order = np.argsort(keys, kind="stable")
    keys, unsettled = keys[order], unsettled[order]
    # Names are places in the order: equal ones share the first place of their group.
    first = np.searchsorted(names[unsettled], names[unsettled])
    same = np.searchsorted(keys, keys)
    renamed = names.copy()
    renamed[unsettled] = names[unsettled] + same - first
    return _sort_names(renamed, 2 * span)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` in order; its last symbol must be 0 and occur nowhere else."""
    smaller = _falls_and_rises(text)
    positions = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(positions) == 0:
        positions = np.array([len(text) - 1])
    rough = _induce(text, smaller, positions[np.argsort(text[positions], kind="stable")])
    marked = np.zeros(len(text), bool)
    marked[positions] = True
    ordered = rough[marked[rough]]
    names = _names(text, positions, ordered)
    sizes = np.bincount(names)
    places = (np.cumsum(sizes) - sizes)[names]
    return _induce(text, smaller, positions[_sort_names(places)])


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, fresh: np.ndarray, most: int) -> np.ndarray:
    """How far each suffix agrees with the one before it in the order, up to ``most``, by position in the text.

    Only where the symbols before both suffixes differ is the text compared;
    elsewhere the value is one less than at the position before. ``fresh`` marks
    positions that are always compared.
    """
    previous = np.zeros(len(text), np.int32)
    previous[suffixes[1:]] = suffixes[:-1]
    previous[suffixes[0]] = len(text) - 1
    place = np.arange(len(text))
    compared = fresh | (text[place - 1] != text[previous - 1]) | (previous == 0)
    compared[0] = True
    left = np.flatnonzero(compared)
    values = np.zeros(len(text), np.int32)
    active, step, last = left, 0, len(text) - 1
    while len(active) and step < most:
        a, b = active + step, previous[active] + step
        inside = (a < last) & (b < last)
        active = active[inside]
        active = active[text[a[inside]] == text[b[inside]]]
        step += 1
        values[active] = step
    source = np.maximum.accumulate(np.where(compared, place, 0))
    return np.maximum(values[source] - (place - source), 0)
