"""Exponentially weighted means as JVM window expressions.

The weight-normalised EWMA of span s is, with q = 1 - 2 / (s + 1),

    ema[t] = sum_k q^k x[t-k] / sum_k q^k        (k >= 0, x[t-k] not null)

where k counts rows. A missing x still ages the older weights, so on such a
row the value repeats. Spark has no recursive window aggregate, and a single
running sum of ``x * q^-i`` overflows after a few thousand rows, so each series
is cut into blocks of B rows (row index i, block b = i div B, offset j = i mod B):

    N[t] = q^j * S_b(j) + q^(j+B) * S_(b-1)(B-1)

where S_b(j) is the running sum of ``x * q^-j'`` inside block b. Terms from
blocks before b - 1 weigh less than q^B, which B is chosen to make negligible
(below 1e-17 of a value in row t) while q^-B stays far from overflow. A row
without a value takes the last ratio, so no gap is too long. The denominator uses 1 in
place of x. Every step is a window over the series' own partition, so the job
adds no exchange and stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# exp(-40): weight below which older blocks are dropped.
_DROP_LOG = 40.0
# exp(600): the largest scale factor q^-j allowed inside a block.
_MAX_LOG = 600.0


def decay(span: float) -> float:
    """The per-row decay q = 1 - 2 / (span + 1)."""
    if span < 1:
        raise ValueError(f"span must be >= 1, got {span}")
    return 1.0 - 2.0 / (span + 1.0)


def block_rows(spans) -> int:
    """A block length that suits every span in ``spans``."""
    rates = [-math.log(decay(s)) for s in spans if decay(s) > 0]
    if not rates:
        return 1024
    need = max(_DROP_LOG / r for r in rates)
    allow = min(_MAX_LOG / r for r in rates)
    rows = 1 << max(4, math.ceil(math.log2(need)))
    if rows > allow:
        raise ValueError(f"spans {sorted(spans)} are too far apart for one block size")
    return rows


def min_block_rows(spans) -> int:
    """The fewest rows per block for which dropped blocks weigh below exp(-40)."""
    rates = [-math.log(decay(s)) for s in spans if decay(s) > 0]
    return math.ceil(max(_DROP_LOG / r for r in rates)) if rates else 1


def add_ewmas(df: DataFrame, specs: list[tuple[str, str, float]], key: str = "Ticker",
              index: str = "_i", rows: int | None = None,
              keep_blocks: bool = False) -> DataFrame:
    """Add one EWMA column per ``(output, source, span)`` in ``specs``.

    ``index`` must hold each row's 0-based position inside its ``key`` series.
    Chained calls (an EWMA of an EWMA) should pass the same ``rows`` and
    ``keep_blocks=True`` on all but the last call, so every window shares one
    sort order.
    """
    if not specs:
        return df
    need = block_rows([s for _, _, s in specs])
    rows = rows or need
    if rows < min_block_rows([s for _, _, s in specs]):
        raise ValueError(f"{rows} rows per block are too few for spans {[s for _, _, s in specs]}")
    blk, off = "_ewm_b", "_ewm_j"
    if blk not in df.columns:
        df = (df.withColumn(blk, F.floor(F.col(index) / rows))
                .withColumn(off, F.col(index) - F.col(blk) * rows))
    in_block = Window.partitionBy(key, blk).orderBy(index)
    in_series = Window.partitionBy(key).orderBy(blk, index)
    run_block = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_series = in_series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = F.col(off)

    # 1. running sums inside the block
    stage1 = []
    for out, src, span in specs:
        q = decay(span)
        x = F.col(src)
        if q == 0.0:
            continue
        lnq = math.log(q)
        scale = F.exp(-j * lnq)
        stage1.append(F.sum(F.coalesce(x, F.lit(0.0)) * scale).over(run_block).alias(f"_{out}_sn"))
        stage1.append(F.sum(F.when(x.isNotNull(), scale).otherwise(0.0)).over(run_block)
                      .alias(f"_{out}_sd"))
    df = df.select("*", *stage1)

    # 2. the previous block's totals, read at each block's first row
    stage2 = []
    for out, src, span in specs:
        if decay(span) == 0.0:
            continue
        for part in ("sn", "sd"):
            stage2.append(F.when(j == 0, F.lag(f"_{out}_{part}", 1).over(in_series))
                          .alias(f"_{out}_p{part}"))
    df = df.select("*", *stage2)
    stage3 = []
    for out, src, span in specs:
        if decay(span) == 0.0:
            continue
        for part in ("sn", "sd"):
            stage3.append(F.coalesce(F.last(f"_{out}_p{part}", ignorenulls=True).over(run_series),
                                     F.lit(0.0)).alias(f"_{out}_c{part}"))
    df = df.select("*", *stage3)

    # 3. combine and divide on rows with a value, where older blocks are negligible;
    # a row without one repeats the last ratio, however long the gap
    ratios = []
    for out, src, span in specs:
        q = decay(span)
        x = F.col(src)
        if q == 0.0:
            ratios.append(x.alias(f"_{out}_r"))
            continue
        lnq = math.log(q)
        num = F.exp(j * lnq) * F.col(f"_{out}_sn") + F.exp((j + rows) * lnq) * F.col(f"_{out}_csn")
        den = F.exp(j * lnq) * F.col(f"_{out}_sd") + F.exp((j + rows) * lnq) * F.col(f"_{out}_csd")
        ratios.append(F.when(x.isNotNull() & (den > 0), num / den).alias(f"_{out}_r"))
    df = df.select("*", *ratios)
    df = df.select("*", *[F.last(f"_{out}_r", ignorenulls=True).over(run_series).alias(out)
                          for out, _, _ in specs])
    helpers = [c for c in df.columns if (c.startswith("_ewm_") and not keep_blocks) or
               any(c.startswith(f"_{out}_") for out, _, _ in specs)]
    return df.drop(*helpers)


def ewma_column_reference(values: list, span: float) -> list:
    """Plain-Python EWMA of a list (None for missing), used to check the blocked form."""
    q = decay(span)
    num = den = 0.0
    out = []
    for v in values:
        num *= q
        den *= q
        if v is not None:
            num += v
            den += 1.0
        out.append(num / den if den > 0 else None)
    return out
