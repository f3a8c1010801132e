"""Lasting shifts in a country's ratings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A further period has to lower the cost by this many variances times log(reviews).
PENALTY = 5.0
#: Costs that differ by less than this share of the reviews are equal.
EQUAL = 1e-9
_PERIODS = "country string, first_month string, last_month string, reviews bigint, average_rating double"


def best_periods(count: np.ndarray, total: np.ndarray, squares: np.ndarray) -> list[tuple[int, int]]:
    """First and last month of each period in the split of least cost, fewest periods first.

    By months in order: number, sum and sum of squares of the ratings.
    """
    n, s, q = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (count, total, squares))
    months = len(count)
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = (q[None, :] - q[:, None]) - (s[None, :] - s[:, None]) ** 2 / (n[None, :] - n[:, None])
    spread[np.tril_indices(months + 1)] = np.inf  # from month i up to, not including, month j > i
    penalty = PENALTY * spread[0, months] / n[-1] * np.log(n[-1])
    costs, origins = [spread[0]], []
    # More periods cannot pay off once their penalty alone exceeds the best cost.
    while len(costs) < months and penalty * len(costs) < min(c[months] + penalty * k for k, c in enumerate(costs)):
        ways = costs[-1][:, None] + spread
        origins.append(ways.argmin(axis=0))
        costs.append(ways.min(axis=0))
    whole = np.array([c[months] + penalty * k for k, c in enumerate(costs)])
    periods, end = [], months
    for k in range(int(np.argmax(whole < whole.min() + EQUAL * n[-1])), -1, -1):
        start = int(origins[k - 1][end]) if k else 0
        periods.append((start, end - 1))
        end = start
    return periods[::-1]


def _split(months: pa.Table) -> pa.Table:
    months = months.sort_by("month")
    count, total, squares = (months[c].to_numpy() for c in ("reviews", "total", "squares"))
    rows = [
        {
            "country": months["country"][0].as_py(),
            "first_month": months["month"][a].as_py(),
            "last_month": months["month"][b].as_py(),
            "reviews": int(count[a : b + 1].sum()),
            "average_rating": float(total[a : b + 1].sum() / count[a : b + 1].sum()),
        }
        for a, b in best_periods(count, total, squares)
    ]
    names = [("country", pa.string()), ("first_month", pa.string()), ("last_month", pa.string())]
    return pa.Table.from_pylist(rows, pa.schema([*names, ("reviews", pa.int64()), ("average_rating", pa.float64())]))


def rating_shift_months(clean: DataFrame) -> DataFrame:
    """Periods of steady ratings: country, first_month, last_month, reviews, average_rating.

    Months with ratings are split so that squared differences from the period's mean, plus
    a penalty for each further period, are least.  Spark adds ratings up by month before
    the search, so that a task sees one row for each month of a country.
    """
    rated = clean.where("rating is not null and review_date is not null")
    rating = F.col("rating").cast("bigint")
    sums = [F.count("*").alias("reviews"), F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares")]
    months = rated.groupBy("country", F.date_format("review_date", "yyyy-MM").alias("month")).agg(*sums)
    return months.groupBy("country").applyInArrow(_split, _PERIODS)
