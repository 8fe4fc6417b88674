"""Pseudorandom numbers generated by hashing a key, so results are deterministic across tasks."""

from __future__ import annotations

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64 (Steele, Lea and Flood, 2014)."""
    state = state + GOLDEN_GAMMA
    state ^= state >> np.uint64(30)
    state *= np.uint64(0xBF58476D1CE4E5B9)
    state ^= state >> np.uint64(27)
    state *= np.uint64(0x94D049BB133111EB)
    state ^= state >> np.uint64(31)
    return state


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to a uniform float in [0, 1)."""
    return (hashes >> np.uint64(11)) / 2.0**53
