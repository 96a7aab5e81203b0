"""Static binary-fuse filters: about 9 bits a key, no false negatives, one false positive in 256.

A key's fingerprint is the XOR of three cells in neighbouring segments. Building
peels cells that a single key uses, a whole front at a time, and fills them in
reverse order.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


class FuseFilter(NamedTuple):
    seed: int
    segment_length: int
    segment_count: int
    cells: bytes


def _slots(keys: np.ndarray, seed: int, length: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Three cells and a fingerprint for every key."""
    mixed = keys ^ np.uint64(seed)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(factor)
    mixed ^= mixed >> np.uint64(33)
    mask = np.uint64(length - 1)
    first = ((mixed >> np.uint64(32)) * np.uint64(count * length)) >> np.uint64(32)
    second = (first + np.uint64(length)) ^ ((mixed >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * length)) ^ (mixed & mask)
    return np.stack([first, second, third]).astype(np.int64), ((mixed ^ (mixed >> np.uint64(32))) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> FuseFilter:
    """Filter over distinct unsigned 64-bit keys; repeated keys count once."""
    keys = np.unique(keys)
    size = max(len(keys), 2)
    length = 1 << min(18, max(2, int(math.log(size) / math.log(3.33) + 2.25)))
    cells = int(size * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(size))) + 8
    count = max(1, -(-cells // length) - 2)
    seed = 1
    while (order := _peel(slots := _slots(keys, seed, length, count)[0], (count + 2) * length)) is None:
        seed += 1
    prints = _slots(keys, seed, length, count)[1]
    table = np.zeros((count + 2) * length, np.uint8)
    for own, at in reversed(order):
        table[at] = prints[own] ^ table[slots[0, own]] ^ table[slots[1, own]] ^ table[slots[2, own]]
    return FuseFilter(seed, length, count, table.tobytes())


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Fronts of ``(keys, the cell that each had alone)``, or None if some keys can't be parted."""
    used = np.bincount(slots.ravel(), minlength=size)
    held = np.zeros(size, np.int64)
    for row in slots:
        np.bitwise_xor.at(held, row, np.arange(slots.shape[1]))
    order, left, alone = [], slots.shape[1], np.flatnonzero(used == 1)
    while len(alone):
        own, first = np.unique(held[alone], return_index=True)
        order.append((own, alone[first]))
        left -= len(own)
        touched = slots[:, own]
        np.subtract.at(used, touched.ravel(), 1)
        np.bitwise_xor.at(held, touched.ravel(), np.tile(own, 3))
        alone = np.unique(touched)
        alone = alone[used[alone] == 1]
    return None if left else order


def contains(fuse: FuseFilter, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; never False for a key that is."""
    slots, prints = _slots(keys, fuse.seed, fuse.segment_length, fuse.segment_count)
    table = np.frombuffer(fuse.cells, np.uint8)
    return (table[slots[0]] ^ table[slots[1]] ^ table[slots[2]]) == prints
