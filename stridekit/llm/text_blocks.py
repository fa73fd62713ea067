"""Hashes of many words at once, over blocks of text held as arrays."""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
MASK = (1 << 64) - 1
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 2**bits of each."""
    out = []
    for base in (BASE, INVERSE):
        powers = np.ones(1 << bits, np.uint64)
        for k in range(bits):
            powers[1 << k:2 << k] = powers[:1 << k] * np.uint64(pow(int(base), 1 << k, 1 << 64))
        out.append(powers)
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can be used."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _symbols() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64))


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of codes[start:end] for each span; equal spans have equal hashes wherever they stand."""
    up, down = _powers(max(1, int(len(codes)).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_symbols()[codes] * up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
