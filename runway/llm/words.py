"""Stable 64-bit hashes of the words of a text, computed for the whole text at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = b" \t\n\v\f\r"
_IS_WORD = np.array([b not in _SPACES for b in range(256)])
# A random value for each byte, the same one for both cases of A-Z.
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 64, 256, dtype=np.uint64)
_CASED_VALUES = _VALUES.copy()
_VALUES[65:91] = _VALUES[97:123]
_powers = np.ones((2, 1), dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_up_to(size: int) -> np.ndarray:
    """Powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < size:
        steps = np.ones((2, max(size, 1 << 16)), dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _BASE_INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def word_hashes(text: str | None, keep_case: bool = False) -> np.ndarray:
    """A hash for each run of characters other than ASCII white space, with A-Z lower-cased unless told not to.

    A word's hash is a polynomial in its bytes. Running sums over the text give all of them
    together, once each is divided by the power at which its word begins.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_IS_WORD[data].astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    powers = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    values = _CASED_VALUES if keep_case else _VALUES
    np.cumsum(values[data] * powers[0, :len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers[1, starts] + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words."""
    runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for at in range(size):
        runs = mix(runs + words[at:at + len(runs)])
    return runs
