"""Where a series of passes and failures changes its rate for good.

A segment costs twice the negative log-likelihood of its totals at its own rate; every
cut costs ``per_cut`` more.  Of all ways to cut, the cheapest is found exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

TIE = 5e-7


def segment_cost(passed: int, failed: int) -> float:
    return -2 * sum(n * math.log(n / (passed + failed)) for n in (passed, failed) if n)


def best_cuts(passed: Sequence[int], failed: Sequence[int], per_cut: float = 15.0) -> tuple[int, ...]:
    """Places before which to cut.  Of equal costs (to six decimals) the fewest cuts
    hold, then the earliest."""
    n = len(passed)
    p, f = [0, *accumulate(passed)], [0, *accumulate(failed)]
    cost = [[segment_cost(p[j] - p[i], f[j] - f[i]) if i < j else 0.0 for j in range(n + 1)] for i in range(n + 1)]
    least = sum(cost[k][k + 1] for k in range(n))  # what is left with a cut at every place
    layer: list[tuple[float, tuple[int, ...]] | None] = [(cost[0][j], ()) for j in range(n + 1)]
    best, cuts = layer[n]
    for k in range(1, n):
        if least + per_cut * k > best:
            break
        new: list[tuple[float, tuple[int, ...]] | None] = [None] * (n + 1)
        for j in range(k + 1, n + 1):
            for i in range(k, j):
                total, before = layer[i][0] + cost[i][j], (*layer[i][1], i)
                if new[j] is None or total < new[j][0] - TIE or total < new[j][0] + TIE and before < new[j][1]:
                    new[j] = total, before
        layer = new
        if layer[n][0] + per_cut * k < best - TIE:
            best, cuts = layer[n][0] + per_cut * k, layer[n][1]
    return cuts
