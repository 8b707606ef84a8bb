"""Division of series into stretches of steady values, for many series at once, in numpy."""

from __future__ import annotations

import numpy as np

#: Totals closer than this share of a series' own variation are ties.
_TIE = 1e-9


def best_divisions(values: np.ndarray, sizes: np.ndarray, shortest: int) -> list[np.ndarray]:
    """Where each stretch ends in the cheapest division of every row of ``values``.

    Row i holds ``sizes[i]`` values, at least ``shortest``. A division costs the
    squared differences between values and the mean of their stretch, and
    2 ln(n) times the variance of the row for each stretch. Ties go to fewer
    stretches, then to earlier ends. Every stretch has at least ``shortest`` values.

    The cheapest division of the first j values ends in a stretch that starts
    where a cheapest division of fewer values ends, so all of them are found in
    one pass from left to right.
    """
    rows, width = values.shape
    inside = np.arange(width) < sizes[:, None]
    # Around the mean, sums of squares lose no digits.
    x = np.where(inside, values - (np.where(inside, values, 0).sum(1) / sizes)[:, None], 0)
    sums = np.hstack([np.zeros((rows, 1)), np.cumsum(x, 1)])
    squares = np.hstack([np.zeros((rows, 1)), np.cumsum(x * x, 1)])
    spread = squares[:, -1]
    price = 2 * np.log(sizes) * spread / sizes
    cost = np.full((rows, width + 1), np.inf)
    cost[:, 0] = 0
    count = np.zeros((rows, width + 1), np.int32)
    start = np.zeros((rows, width + 1), np.int32)
    every = np.arange(rows)
    for j in range(shortest, width + 1):
        i = np.arange(j - shortest + 1)
        total = cost[:, i] + (squares[:, j, None] - squares[:, i]) - (sums[:, j, None] - sums[:, i]) ** 2 / (j - i) + price[:, None]
        least = total.min(1)
        tied = total <= (least + _TIE * spread)[:, None]
        # argmin takes the first of equal counts: the earliest start.
        best = np.where(tied, count[:, i], width).argmin(1)
        cost[:, j], count[:, j], start[:, j] = total[every, best], count[every, best] + 1, best
    ends = []
    for row, at in enumerate(sizes.tolist()):
        found = []
        while at:
            found.append(at)
            at = int(start[row, at])
        ends.append(np.array(found[::-1]))
    return ends
