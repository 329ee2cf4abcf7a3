"""Lasting shifts of level in a series, by penalised least squares."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def best_cut(x: np.ndarray, w: np.ndarray, penalty: float) -> list[int]:
    """First indices of the runs that cost least.

    A run costs the ``w``-weighted squared distance of its values from their
    mean, plus ``penalty``; of equally good cuts the one with the fewest runs
    wins.  Starts that can no longer be part of a best cut are given up, which
    leaves few of them in a series with shifts.
    """
    n = len(x)
    x = x - np.average(x, weights=w)
    weight, first, second = (np.concatenate([[0.0], np.cumsum(v)]) for v in (w, w * x, w * x * x))
    slack = 1e-9 * max(second[-1], 1e-300)
    cost, runs, last = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    starts = np.array([0])
    for end in range(1, n + 1):
        total = first[end] - first[starts]
        inside = cost[starts] + np.maximum(second[end] - second[starts] - total * total / (weight[end] - weight[starts]), 0.0)
        near = starts[inside <= inside.min() + slack]
        best = near[runs[near].argmin()]
        cost[end], runs[end], last[end] = inside[starts == best][0] + penalty, runs[best] + 1, best
        starts = np.append(starts[inside <= cost[end] + slack], end)
    cuts = [int(last[n])]
    while cuts[-1]:
        cuts.append(int(last[cuts[-1]]))
    return cuts[::-1]


def level_shifts(fact: DataFrame, factor: float = 2.0) -> DataFrame:
    """Runs of fact rows in which a region's avg_megawatts kept one level.

    The penalty of a run is ``factor`` * ln(rows) * the variance of a single
    sample, estimated from neighbouring rows.  Each region is one group: a fact
    holds at most one row per region and hour, however many readings there are.
    """
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("window_start", ignore_index=True)
        x, w = rows["avg_megawatts"].to_numpy(float), rows["total_samples"].to_numpy(float)
        noise = np.mean(np.diff(x) ** 2 / (1 / w[1:] + 1 / w[:-1])) if len(x) > 1 else 0.0
        starts = np.array(best_cut(x, w, factor * math.log(len(x)) * noise))
        ends = np.append(starts[1:], len(x)) - 1
        total = np.add.reduceat(w, starts)
        return pd.DataFrame({
            "region_id": rows["region_id"].iloc[0], "first_hour": rows["window_start"][starts].to_numpy(),
            "last_hour": rows["window_start"][ends].to_numpy(), "total_samples": total.astype(np.int64),
            "avg_megawatts": np.add.reduceat(w * x, starts) / total})

    return fact.select("region_id", "window_start", "avg_megawatts", "total_samples").groupBy("region_id").applyInPandas(
        cut, "region_id string, first_hour timestamp, last_hour timestamp, total_samples bigint, avg_megawatts double")
