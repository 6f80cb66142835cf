"""Word shingles of one text as sets of 64-bit hashes, and SuperMinHash signatures of many sets.

Words are maximal runs of characters other than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash

WIDTH = 5
_CHUNK_CHARS = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_chunks(texts: pd.Series) -> Iterator[slice]:
    """Consecutive rows of about a million characters, so that a batch of long texts needs little memory."""
    ends = texts.str.len().fillna(0).cumsum() // _CHUNK_CHARS
    cuts = np.flatnonzero(np.diff(ends.to_numpy(), prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(texts)]):
        yield slice(a, b)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """The text's distinct shingles, as sorted hashes.

    A text with fewer words than ``width`` has its whole word sequence as its only shingle;
    one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    rolled = hashed[:n]
    for k in range(1, width):
        rolled = mix(rolled + _STEP) ^ hashed[k : n + k]
    return np.unique(mix(rolled))


def superminhash(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` ranks per set; two sets agree in a column with probability equal to
    their Jaccard similarity.

    Every element visits the columns in an order of its own and leaves ``step`` plus a random
    fraction in each. As ranks only grow with the steps, a set is finished as soon as each of its
    columns holds a rank of an earlier step: large sets need one to three steps instead of
    ``size``. Empty sets keep the largest rank everywhere.
    """
    best = np.full((len(sets), size), np.iinfo(np.uint64).max)
    flat = best.reshape(-1)
    lengths = np.array([len(s) for s in sets], np.int64)
    if not lengths.sum():
        return best
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
    order = None
    for step in range(size):
        if step:
            active = best.max(axis=1) >= np.uint64(step << 32)
            keep = active[owner]
            if not keep.any():
                break
            if order is None:
                order = np.tile(np.arange(size, dtype=np.uint16), (int(keep.sum()), 1))
                first = visited[keep]
                order[np.arange(len(first)), first] = 0
                order[:, 0] = first
            elif not keep.all():
                order = order[keep]
            items, owner = items[keep], owner[keep]
        drawn = mix(items + _STEP * np.uint64(step + 1))
        swap = step + ((drawn & np.uint64(0xFFFFFFFF)) % np.uint64(size - step)).astype(np.int64)
        if order is None:
            visited = column = swap
        else:
            rows = np.arange(len(items))
            column = order[rows, swap].astype(np.int64)
            order[rows, swap] = order[:, step]
            order[:, step] = column
        np.minimum.at(flat, owner * size + column, np.uint64(step << 32) | (drawn >> np.uint64(32)))
    return best
