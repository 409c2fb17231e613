"""How strongly the returns of single stocks followed market factors, year by year."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.columns import finite, ratio_change, series_window
from marketspark.operators.cross_market import attach_by_date, forward_fill_calendar

FACTORS = {"sp500": "SP500", "us10y": "US10Y", "gold": "GOLD", "oil": "OIL", "dollar": "DOLLAR"}
MIN_ROWS = 60


def factor_exposures(returns: DataFrame, bars: DataFrame, factors: dict[str, str] = FACTORS,
                     min_rows: int = MIN_ROWS) -> DataFrame:
    """(Ticker, year, rows, alpha, beta_..., r_squared): least-squares fit of ``return`` on the factors' changes.

    ``returns`` holds Ticker, Date and return; ``bars`` the factors' closes, each
    carried forward. A factor's change runs from the ticker's previous row to its own.
    Rows that lack a value do not count, and years without any have no row. The fit
    is NULL with fewer than ``min_rows`` rows, for constant returns, or if it is not unique.

    Spark sums means and covariances; only these reach Python, one small row per ticker and year.
    """
    close = finite(F.col("Close"))
    levels = bars.groupBy("Date").agg(*(F.avg(F.when(F.col("Ticker") == t, close)).alias(f) for f, t in factors.items()))
    rows = attach_by_date(returns.select("Ticker", "Date", F.col("return").alias("r")), forward_fill_calendar(levels, list(factors)))
    rows = rows.withColumns({f"was_{f}": F.lag(f).over(series_window()) for f in factors}) \
        .select("Ticker", F.year("Date").alias("year"), "r", *(ratio_change(F.col(f), F.col(f"was_{f}")).alias(f) for f in factors)) \
        .dropna()
    names = [*factors, "r"]
    sums = rows.groupBy("Ticker", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.array(*map(F.avg, names)).alias("means"), (F.min("r") == F.max("r")).alias("constant"),
        F.array(*(F.covar_pop(a, b) for i, a in enumerate(names) for b in names[:i + 1])).alias("covariances"))
    fields = ["alpha", *(f"beta_{f}" for f in factors), "r_squared"]

    @F.pandas_udf(", ".join(f"{f} double" for f in fields))
    def solve(means: pd.Series, covariances: pd.Series) -> pd.DataFrame:
        fits = []
        for mean, lower in zip(means, covariances):
            c = np.zeros((len(names), len(names)))
            c[np.tril_indices(len(names))] = lower
            c = c + np.tril(c, -1).T
            x, xr, deviation = c[:-1, :-1], c[:-1, -1], np.sqrt(np.diag(c)[:-1])
            if (deviation <= 0).any() or np.linalg.eigvalsh(x / np.outer(deviation, deviation))[0] < 1e-10:
                fits.append([None] * len(fields))
                continue
            beta = np.linalg.solve(x / np.outer(deviation, deviation), xr / deviation) / deviation
            fits.append([mean[-1] - beta @ mean[:-1], *beta, beta @ xr / c[-1, -1]])
        return pd.DataFrame(fits, columns=fields, dtype=float)

    usable = (F.col("rows") >= min_rows) & ~F.col("constant")
    fitted = sums.where(usable).select("Ticker", "year", "rows", solve("means", "covariances").alias("fit")).select(
        "Ticker", "year", "rows", *(finite(F.col(f"fit.{f}")).alias(f) for f in fields))
    return fitted.unionByName(sums.where(~usable).select("Ticker", "year", "rows", *(F.lit(None).cast("double").alias(f) for f in fields)))
