"""Periods in which two countries agreed about equally often, and the years between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .alliances import decisive_masks, pair_agreement, resolution_years

#: Scores closer than this count as equal.
SAME_SCORE = 1e-6


def best_periods(alike: np.ndarray, shared: np.ndarray, cost: float) -> list[int]:
    """Where to cut the years so that the sum over all periods of ``alike ** 2 / shared - cost`` is largest.

    Returns the place of each period's first year, 0 first.  Of equal sums the one with the
    fewest periods counts, then the one with the earliest cuts.
    """
    a, s = (np.concatenate([[0], np.cumsum(v)]).astype(float) for v in (alike, shared))
    scores, starts = np.zeros(len(a)), [[]]
    for end in range(1, len(a)):
        total = scores[:end] + (a[end] - a[:end])**2 / (s[end] - s[:end]) - cost
        scores[end] = total.max()
        equal = np.flatnonzero(total > scores[end] - SAME_SCORE)
        starts.append(min((starts[i] + [int(i)] for i in equal), key=lambda cuts: (len(cuts), cuts)))
    return starts[-1]


def turning_points(vote: DataFrame, resolution: DataFrame, cost: float = 3.0) -> DataFrame:
    """(country1, country2, year, rate_before, rate_after) for each year in which a pair's agreement moved to a new level.

    Years without a resolution that both decided are passed over.  A higher ``cost`` leaves fewer periods.
    """
    yearly = pair_agreement(decisive_masks(vote, resolution_years(resolution), ["year"]), ["year"]).where("country1 < country2 and shared > 0")
    pairs = yearly.groupBy("country1", "country2").agg(F.sort_array(F.collect_list(F.struct("year", "alliance", "shared"))).alias("years"))
    fields = {"country1": pa.string(), "country2": pa.string(), "year": pa.int32(), "rate_before": pa.float64(), "rate_after": pa.float64()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for one, other, years in zip(*(batch.column(c) for c in ("country1", "country2", "years"))):
                year, alike, shared = (years.values.field(i).to_numpy() for i in range(3))
                starts = best_periods(alike, shared, cost)
                rates = np.add.reduceat(alike, starts) / np.add.reduceat(shared, starts)
                found += [(one.as_py(), other.as_py(), int(year[at]), *rates[i:i + 2].tolist()) for i, at in enumerate(starts[1:])]
            columns = zip(*found) if found else [[]] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values())], list(fields))

    return pairs.mapInArrow(cut, "country1 string, country2 string, year int, rate_before double, rate_after double")
