"""Days on which a category's order volume jumped to a new level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import plain_text

BREAKS = "category string, break_date date, mean_before double, mean_after double"


def best_cuts(series: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series so that squared differences from the segments' means, plus
    ``penalty`` for each cut, are smallest.

    Works from the end: the best cuts of every rest of the series are known when an
    earlier day is reached. Of equal choices the one with fewer cuts counts, then the
    one that cuts first.
    """
    n = len(series)
    values = series - series.mean()
    sums, squares = np.concatenate([[0], np.cumsum(values)]), np.concatenate([[0], np.cumsum(values**2)])
    cost, cuts, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n], cuts[n] = -penalty, -1  # the last segment needs no cut behind it
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(spread, 0) + penalty + cost[ends]
        equal = np.flatnonzero(total <= total.min() + 1e-9 * (1 + squares[n]))
        chosen = equal[np.argmin(cuts[ends[equal]])]
        cost[start], cuts[start], following[start] = total[chosen], cuts[ends[chosen]] + 1, ends[chosen]
    found, at = [], int(following[0])
    while at < n:
        found.append(at)
        at = int(following[at])
    return found


def _breaks_of(category: pd.DataFrame) -> pd.DataFrame:
    """The breaks of one category from its days with orders; other days have none."""
    days = pd.date_range(category["first"].iloc[0], category["last"].iloc[0])
    counts = pd.Series(category["n"].to_numpy(), index=pd.to_datetime(category["day"]))
    series = counts.reindex(days, fill_value=0).to_numpy(float)
    noise = np.mean(np.diff(series) ** 2) / 2 if len(series) > 1 else 0.0
    cuts = best_cuts(series, 3 * math.log(len(series)) * noise)
    edges = [0, *cuts, len(series)]
    means = [series[a:b].mean() for a, b in zip(edges[:-1], edges[1:])]
    return pd.DataFrame(
        {"category": category["category"].iloc[0], "break_date": days[cuts].date, "mean_before": means[:-1], "mean_after": means[1:]}
    )


def volume_break_dates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Days on which the number of a category's orders per day moved to a new level.

    Spelling variants of a category count as one. Orders and lines are reduced to one
    count per category and day in Spark; only these series, as long as the calendar,
    are searched for breaks, one category per call.

    Columns: category, break_date (first day of the new level), mean_before,
    mean_after.
    """
    dated = orders.where("order_date IS NOT NULL").select("order_id", F.col("order_date").alias("day")).distinct()
    spellings = lines.select("category").where("category IS NOT NULL").distinct().select("category", plain_text("category").alias("plain"))
    held = lines.select("order_id", "category").distinct().join(spellings, "category").select("order_id", F.col("plain").alias("category"))
    daily = dated.join(held.distinct(), "order_id").groupBy("category", "day").agg(F.count(F.lit(1)).alias("n"))
    span = dated.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    return daily.crossJoin(F.broadcast(span)).groupBy("category").applyInPandas(_breaks_of, BREAKS)
