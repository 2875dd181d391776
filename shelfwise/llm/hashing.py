"""Word and word-run hashes of whole texts, vectorised over each text inside a task."""

from __future__ import annotations

import numpy as np
import pandas as pd

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_HALF = np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> _HALF)) * _MIX
    return x ^ (x >> _HALF)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word."""
    if not words:
        return np.empty(0, np.uint64)
    column = np.empty(len(words), object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words.

    Runs double in length until two of them, which may overlap, cover the whole run.
    """
    if len(words) < length:
        return np.empty(0, np.uint64)
    runs, covered = words, 1
    while covered < length:
        step = min(covered, length - covered)
        runs = mixed(runs[:-step] * _ODD + runs[step:] + np.uint64(covered + step))
        covered += step
    return runs
