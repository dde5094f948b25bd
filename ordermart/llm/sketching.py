"""Fast similarity sketches of shingle sets.

A sketch has a fixed number of coordinates. In each round every element of
the set is hashed anew, which gives it a coordinate and a value, and each
coordinate keeps the smallest value of the first round that reached it. If
chance leaves a coordinate empty for as many rounds as there are
coordinates, one more round for each coordinate puts all elements there. So
every coordinate is filled, and two sets agree in a coordinate with the
probability of their Jaccard similarity. Since the elements are dealt out
among the coordinates, the share of equal ones varies less than with
independent hash functions, and a large set needs few rounds.
"""

from __future__ import annotations

import numpy as np

from ordermart.llm.text import SPACED, SpanHasher, mix64, spans

_EMPTY = np.uint64(2 ** 64 - 1)
_SHIFT = np.uint64(32)
_STEP = 0x9E3779B97F4A7C15
#: Elements hashed at a time, over one or more rounds.
BATCH = 1 << 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of every text, in ascending order,
    and the bounds of each text's. A text of fewer words than ``size`` is
    one shingle, one without words has none."""
    starts, ends, first = spans(data, offsets, SPACED)
    words = hasher(data, starts, ends)
    counts = np.diff(first)
    texts = np.repeat(np.arange(len(counts)), counts)
    follow = np.minimum(counts, size)[texts]  # words of a shingle
    place = np.arange(len(words)) - np.repeat(first[:-1], counts)
    begins = np.flatnonzero(place + follow <= counts[texts])
    shingles = words[begins]
    for step in range(1, size):
        longer = follow[begins] > step
        shingles[longer] = mix64(shingles[longer] * np.uint64(_STEP) + words[begins[longer] + step])
    texts = texts[begins]
    order = np.lexsort((shingles, texts))
    shingles, texts = shingles[order], texts[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (texts[1:] != texts[:-1])
    return shingles[new], np.searchsorted(texts[new], np.arange(len(counts) + 1))


def sketches(elements: np.ndarray, bounds: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` values for every set. Empty sets keep empty coordinates."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    table = np.full(len(sizes) * coordinates, _EMPTY)
    number = 0
    while len(elements) and number < 2 * coordinates:
        # Later rounds have greater values, so rounds past a set's last one change nothing.
        rounds = np.arange(number, min(2 * coordinates, number + max(1, BATCH // len(elements))), dtype=np.uint64)
        number += len(rounds)
        values = mix64(elements[None] + (rounds[:, None] + np.uint64(1)) * np.uint64(_STEP))
        place = (values >> _SHIFT) * np.uint64(coordinates) >> _SHIFT
        place = np.where(rounds[:, None] < coordinates, place, rounds[:, None] - np.uint64(coordinates) * (rounds[:, None] >= coordinates))
        values = (rounds[:, None] << _SHIFT) | (values & np.uint64(0xFFFFFFFF))
        np.minimum.at(table, (owner * coordinates + place.astype(np.int64)).ravel(), values.ravel())
        open_sets = (table.reshape(-1, coordinates) == _EMPTY).any(axis=1)
        left = open_sets[owner]
        elements, owner = elements[left], owner[left]
    return table.reshape(-1, coordinates)


def band_keys(table: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band of ``rows`` coordinates; equal keys mean equal coordinates of the same band."""
    bands = table.reshape(len(table), -1, rows)
    keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2])
    for i in range(rows):
        keys = mix64(keys * np.uint64(_STEP) + bands[:, :, i])
    return keys
