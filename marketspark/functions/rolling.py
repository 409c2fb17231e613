"""Rolling statistics of one series as NumPy arrays, with NaN for a missing value.

Each helper works on all rows of a series at once. Every window is summed from its oldest
row to its newest, as Spark's own windows are, and no value is ever taken back out of a
running total (which would leave rounding errors).
"""

from __future__ import annotations

import numpy as np

from marketspark.functions.ewma import decay

_NEGLIGIBLE = 1e-17  # weight of rows that no longer count in an exponential mean


def only_finite(x: np.ndarray) -> np.ndarray:
    return np.where(np.isfinite(x), x, np.nan)


def shifted(x: np.ndarray, rows: int) -> np.ndarray:
    """The value ``rows`` rows back, or ahead where ``rows`` is negative."""
    out = np.full(len(x), np.nan)
    if 0 <= rows < len(x):
        out[rows:] = x[:len(x) - rows]
    elif 0 < -rows < len(x):
        out[:rows] = x[-rows:]
    return out


def carried_forward(x: np.ndarray) -> np.ndarray:
    """The latest known value at or before each row."""
    return x[np.maximum.accumulate(np.where(np.isnan(x), 0, np.arange(len(x))))]


def trailing_means(x: np.ndarray, lengths) -> dict[int, np.ndarray]:
    """Per length n, the mean of each row and the n - 1 before it; NaN unless all are known."""
    out = {n: np.full(len(x), np.nan) for n in lengths}
    for n, found in out.items():
        full = max(len(x) - n + 1, 0)  # rows with a full window
        total = np.zeros(full)
        for k in range(n if full else 0):
            total += x[k:k + full]
        found[len(x) - full:] = total / n
    return out


def trailing_deviations(x: np.ndarray, lengths) -> dict[int, np.ndarray]:
    """As :func:`trailing_means`, the sample standard deviation."""
    out = {n: np.full(len(x), np.nan) for n in lengths}
    for n, found in out.items():
        full = max(len(x) - n + 1, 0) if n > 1 else 0
        mean, squares = np.zeros(full), np.zeros(full)
        for k in range(n if full else 0):
            off = x[k:k + full] - mean
            step = off / (k + 1)
            mean += step
            squares += off * (off - step)
        found[len(x) - full:] = np.sqrt(squares / max(n - 1, 1))
    return out


def exponential_mean(x: np.ndarray, span: float) -> np.ndarray:
    """Weight-normalised exponential mean over all rows so far.

    A missing row ages the older weights and repeats the last mean. Sums over 1, 2, 4 ...
    rows double until what is older has no weight left.
    """
    q, known, rows = decay(span), ~np.isnan(x), 1
    total, weight = np.where(known, x, 0.0), known.astype(float)
    while rows < len(x) and q ** rows > _NEGLIGIBLE:
        total[rows:] += q ** rows * total[:-rows]
        weight[rows:] += q ** rows * weight[:-rows]
        rows *= 2
    return carried_forward(np.divide(total, weight, out=np.full(len(x), np.nan), where=known))
