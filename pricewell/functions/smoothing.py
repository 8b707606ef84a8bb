"""Exponential smoothing with drift, for many monthly series at once, in numpy."""

from __future__ import annotations

import warnings

import numpy as np

#: Share of a new reading that goes into the level, and share of the usual growth that goes on. Fitted per series.
PACES = (0.3, 0.5, 0.7, 1.0)
DRIFTS = (0.0, 0.5, 0.8, 1.0)
#: Forecasts so many months ahead, over so many recent months, decide between them.
AHEAD = (3, 6, 12)
RECENT = 120
#: A reading this far off the median of the months around it tells nothing about the next ones.
FAR_OFF = np.log(1.25)


def _nan_median(values: np.ndarray, axis: int) -> np.ndarray:
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", RuntimeWarning)  # all-NaN slices give NaN, as wanted
        return np.nanmedian(values, axis=axis)


def _without_outliers(x: np.ndarray) -> np.ndarray:
    padded = np.pad(x, ((0, 0), (2, 2)), constant_values=np.nan)
    around = _nan_median(np.stack([padded[:, k : k + x.shape[1]] for k in range(5)]), axis=0)
    kept = np.where(np.abs(x - around) > FAR_OFF, np.nan, x)
    # Few readings that contradict each other are still all there is.
    return np.where(np.isnan(kept).all(1, keepdims=True), x, kept)


def _levels(x: np.ndarray, growth: np.ndarray, pace: float) -> np.ndarray:
    """The smoothed level after each month; a missing month only grows. NaN before the first reading."""
    out, level = np.empty_like(x), np.full(len(x), np.nan)
    for month in range(x.shape[1]):
        new, expected = x[:, month], level + growth
        level = np.where(np.isnan(new), expected, np.where(np.isnan(level), new, expected + pace * (new - expected)))
        out[:, month] = level
    return out


def forecast(values: np.ndarray, months: int) -> np.ndarray:
    """The next ``months`` values of each row of positive monthly ``values``; NaN is a missing month.

    Works on logarithms, so forecasts are positive. The usual growth is the
    median change over twelve months. How fast the level follows new readings,
    and how much of that growth goes on, is what would have forecast each
    series best so far; repeating the last value is among the choices. Every
    row needs a value.
    """
    x = _without_outliers(np.log(values))
    growth = np.nan_to_num(_nan_median(x[:, 12:] - x[:, :-12], axis=1) / 12) if x.shape[1] > 12 else np.zeros(len(x))
    best, out = np.full(len(x), np.inf), np.empty((len(x), months))
    for pace in PACES:
        for drift in DRIFTS:
            step = drift * growth
            levels = _levels(x, step, pace)
            error = np.zeros(len(x))
            for ahead in AHEAD:
                recent = min(RECENT, x.shape[1] - ahead)
                if recent > 0:
                    missed = np.abs(x[:, -recent:] - levels[:, -recent - ahead : -ahead] - ahead * step[:, None])
                    error += np.nansum(missed, axis=1) / np.maximum((~np.isnan(missed)).sum(1), 1)
            better = error < best
            best[better] = error[better]
            out[better] = (levels[:, -1:] + np.arange(1, months + 1) * step[:, None])[better]
    return np.exp(out)
