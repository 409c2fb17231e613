"""Hidden Markov models of one long series, fitted and decoded by several tasks.

A series is cut into date blocks, each packed into one row. What a block does to
the state of the series is a small matrix with a row for each state before it and a
column for each state at its end: of probabilities for fitting, of best path scores
for decoding. Chaining these matrices gives every block what it needs to know of the
rows before and after it, so all blocks of a step run at the same time:

* an EM step multiplies the blocks' matrices, then every block computes its expected
  counts and moments, and Spark adds them up;
* decoding finds the states at the edges of all blocks, then every block recovers
  the path between its own two.

The results are those of the kernels in :mod:`marketspark.operators.hmm` over the
whole series at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.operators import hmm
from marketspark.schemas import REGIME_MODELS

BLOCK_DAYS = 3_653  # ten years, at most as many rows
RANK_BY = "volatility_30d"


def pack_blocks(obs: DataFrame, names: list[str], block_days: int = BLOCK_DAYS) -> DataFrame:
    """(Ticker, block, names, dates, x, volatility): the observation rows of each date block as one row.

    ``dates`` (days since 1970) and ``x`` (the features ``names``, row after row) hold their numbers as bytes.
    """
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("Date")
        dates = pd.to_datetime(rows["Date"]).to_numpy().astype("datetime64[D]").astype(np.int64)
        return pd.DataFrame([(rows["Ticker"].iloc[0], rows["block"].iloc[0], names, dates.tobytes(),
                              rows[names].to_numpy(float).tobytes(), rows[RANK_BY].to_numpy(float))])

    block = F.floor(F.unix_date("Date") / block_days)
    columns = dict.fromkeys(["Ticker", "Date", *names, RANK_BY])
    return obs.select(*columns).withColumn("block", block).groupBy("Ticker", "block") \
        .applyInPandas(pack, "Ticker string, block long, names array<string>, dates binary, x binary, volatility array<double>")


def _chain(mats: np.ndarray, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """All matrices of a stack joined in order, neighbours first."""
    while len(mats) > 1:
        odd = mats[len(mats) - len(mats) % 2:]
        mats = np.concatenate([join(mats[0:len(mats) - len(odd):2], mats[1::2]), odd])
    return mats[0]


def _log_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of matrices given and returned as logarithms."""
    high_a, high_b = a.max(axis=(-2, -1), keepdims=True), b.max(axis=(-2, -1), keepdims=True)
    high_a, high_b = (np.where(np.isfinite(h), h, 0.0) for h in (high_a, high_b))
    with np.errstate(divide="ignore"):
        return np.log(np.exp(a - high_a) @ np.exp(b - high_b)) + high_a + high_b


def _best_sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Scores of the best path through two blocks, from those through each."""
    return (a[..., :, :, None] + b[..., None, :, :]).max(axis=-2)


def _moves(model: hmm.GaussianHMM, z: np.ndarray, opens: bool) -> np.ndarray:
    """T x K x K logarithms: from the state before a row to its own state, with the row's density.

    A series has no state before its first row, so there all of them lead on alike.
    """
    log_b = hmm.log_densities(z, model.means, model.covs)
    with np.errstate(divide="ignore"):
        moves = np.log(model.trans) + log_b[:, None, :]
        if opens:
            moves[0] = np.log(model.start) + log_b[0]
    return moves


class SeriesFit:
    """EM steps over the packed blocks of one series."""

    def __init__(self, blocks: DataFrame, center: np.ndarray, scale: np.ndarray, n_states: int):
        self.blocks, self.center, self.scale, self.k = blocks, center, scale, n_states

    def _each_block(self, fn: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
        """(block, numbers) with what ``fn`` returns for each block's number, z and volatility."""
        center, scale = self.center, self.scale

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = [(block, fn(block, (np.frombuffer(x).reshape(-1, len(center)) - center) / scale, vol).ravel())
                       for block, x, vol in zip(batch["block"], batch["x"], batch["volatility"])]
                yield pd.DataFrame(out, columns=["block", "numbers"])
        return self.blocks.mapInPandas(run, "block long, numbers array<double>")

    def _small(self, per_block: DataFrame) -> dict[int, np.ndarray]:
        """A few numbers per block, in block order."""
        rows = per_block.toPandas().sort_values("block")
        return {int(b): np.array(n) for b, n in zip(rows["block"], rows["numbers"])}

    def _summed(self, per_block: DataFrame) -> np.ndarray:
        sums = per_block.select(F.posexplode("numbers")).groupBy("pos").agg(F.sum("col").alias("total")).toPandas()
        return sums.sort_values("pos")["total"].to_numpy()

    def _model(self, sums: np.ndarray, before: hmm.GaussianHMM | None) -> hmm.GaussianHMM:
        """Parameters from summed first posteriors, transitions, weights and moments."""
        k, d = self.k, len(self.center)
        first, xi, weight, m1, m2 = np.split(sums, np.cumsum([k, k * k, k, k * d]))
        xi, m1, m2 = xi.reshape(k, k), m1.reshape(k, d), m2.reshape(k, d, d)
        if before is None:  # counted from labels: one more transition of each kind, frequencies as start
            first, xi = weight, xi + 1
            mean = m1.sum(axis=0) / weight.sum()
            pooled = m2.sum(axis=0) / weight.sum() - np.outer(mean, mean) + hmm.MIN_COVAR * np.eye(d)
            before = hmm.GaussianHMM(first, xi, np.tile(mean, (k, 1)), np.tile(pooled, (k, 1, 1)))
        out = xi.sum(axis=1, keepdims=True)
        trans = np.where(out > 0, xi / np.where(out > 0, out, 1.0), before.trans)
        means, covs = before.means.copy(), before.covs.copy()
        for s in np.flatnonzero(weight >= 1e-8):
            means[s] = m1[s] / weight[s]
            cov = m2[s] / weight[s] - np.outer(means[s], means[s])
            covs[s] = 0.5 * (cov + cov.T) + hmm.MIN_COVAR * np.eye(d)
        return hmm.GaussianHMM(first / first.sum(), trans, means, covs)

    @staticmethod
    def _sums(gamma: np.ndarray, xi: np.ndarray, z: np.ndarray, opens: bool) -> np.ndarray:
        second = np.einsum("tk,ti,tj->kij", gamma, z, z, optimize=True)
        return np.concatenate([x.ravel() for x in (gamma[0] * opens, xi, gamma.sum(axis=0), gamma.T @ z, second)])

    def start(self) -> hmm.GaussianHMM:
        """The model counted from states that are equal shares of the rows, by volatility."""
        k = self.k
        last = self._small(self._each_block(lambda block, z, vol: vol[-1:]))
        volatility = self.blocks.select(F.explode("volatility").alias("v"))
        n = volatility.count()
        cuts = [(-(-s * n // k) + 0.5) / n for s in range(1, k)]
        limits = np.array(volatility.agg(F.percentile_approx("v", cuts, 1_000_000)).first()[0])
        blocks = list(last)
        before = {b: int(np.searchsorted(limits, last[a][0], "right")) for a, b in zip(blocks, blocks[1:])}
        sums = self._sums

        def labelled(block: int, z: np.ndarray, vol: np.ndarray) -> np.ndarray:
            states = np.searchsorted(limits, vol, "right")
            xi = np.zeros((k, k))
            path = np.concatenate([[before[block]], states]) if block in before else states
            np.add.at(xi, (path[:-1], path[1:]), 1.0)
            return sums(np.eye(k)[states], xi, z, block not in before)
        return self._model(self._summed(self._each_block(labelled)), None)

    def edges(self, model: hmm.GaussianHMM, first: int) -> tuple[dict[int, tuple[np.ndarray, np.ndarray]], float]:
        """What each block must know of the others, and the log-likelihood of the series.

        That is the distribution of the state before the block and the backward
        message behind it.
        """
        k = self.k
        mats = {b: m.reshape(k, k) for b, m in self._small(self._each_block(
            lambda block, z, vol: _chain(_moves(model, z, block == first), _log_product))).items()}
        entering, at = {}, np.full(k, -np.log(k))
        ll = 0.0
        for b, m in mats.items():
            entering[b] = np.exp(at)
            at = np.logaddexp.reduce(at[:, None] + m, axis=0)
            total = np.logaddexp.reduce(at)
            at, ll = at - total, ll + total
        leaving, back = {}, np.zeros(k)
        for b in reversed(mats):
            leaving[b] = np.exp(back)
            back = np.logaddexp.reduce(mats[b] + back, axis=1)
            back = back - back.max()
        return {b: (entering[b], leaving[b]) for b in mats}, float(ll)

    def step(self, model: hmm.GaussianHMM, edges: dict, first: int) -> hmm.GaussianHMM:
        """The parameters that one EM step makes of ``model``."""
        sums = self._sums

        def counted(block: int, z: np.ndarray, vol: np.ndarray) -> np.ndarray:
            entering, leaving = edges[block]
            start = model.start if block == first else entering @ model.trans
            gamma, xi, _ = hmm.expected_counts(replace(model, start=start), z, leaving)
            if block != first:  # the transition into the block's first row
                xi = xi + entering[:, None] * model.trans * (gamma[0] / np.where(start > 0, start, 1.0))
            return sums(gamma, xi, z, block == first)
        return self._model(self._summed(self._each_block(counted)), model)

    def fit(self, max_iter: int) -> tuple[hmm.GaussianHMM, float]:
        """The best model that EM reaches from the counted one, and its log-likelihood."""
        first = self.blocks.agg(F.min("block")).first()[0]
        model = best = self.start()
        best_ll = previous = float("-inf")
        for _ in range(max_iter + 1):
            edges, ll = self.edges(model, first)
            if ll > best_ll:
                best, best_ll = model, ll
            if not ll - previous >= hmm.TOLERANCE:
                break
            previous = ll
            model = self.step(model, edges, first)
        return best, best_ll


def fit_series(obs: DataFrame, names: list[str], n_states: int, max_iter: int,
               block_days: int = BLOCK_DAYS) -> DataFrame:
    """One model row for the one ticker of ``obs``, as ``regimes.fit_models`` gives it; no row without observations.

    The Spark driver holds the model and a K x K matrix per block, never the rows.
    """
    spark, obs = obs.sparkSession, obs.persist()
    blocks = pack_blocks(obs, names, block_days).persist()
    try:
        stats = obs.agg(F.max("Ticker"), F.max("Date"), F.count(F.lit(1)),
                        *(f(n) for n in names for f in (F.avg, F.stddev_pop))).first()
        ticker, through, rows = stats[:3]
        if rows <= n_states:
            return spark.createDataFrame([], REGIME_MODELS)
        center, scale = np.array(stats[3::2], float), np.array(stats[4::2], float)
        scale = np.where(scale <= 1e-12 * np.maximum(1.0, np.abs(center)), 1.0, scale)
        model, _ = SeriesFit(blocks, center, scale, n_states).fit(max_iter)
        row = {"model_key": f"hmm-{ticker}-{through:%Y%m%d}", "ticker": ticker, "trained_through": through,
               "n_states": n_states, "features": list(names), "center": center.tolist(), "scale": scale.tolist(),
               "start_prob": model.start.tolist(), "transition": model.trans.tolist(), "means": model.means.tolist(),
               "covariances": model.covs.tolist(), "state_rank": [None] * n_states}
        decoded = decode_blocks(blocks, spark.createDataFrame([row], REGIME_MODELS))
        calmest = decoded.groupBy("state").agg(F.avg(RANK_BY).alias("v")).orderBy("v", "state").collect()
        for rank, state in enumerate(calmest):
            row["state_rank"][state["state"]] = rank
        return spark.createDataFrame([row], REGIME_MODELS)
    finally:
        blocks.unpersist()
        obs.unpersist()


def _parts(row: dict) -> tuple[hmm.GaussianHMM, np.ndarray]:
    """The model of a row of blocks and models, and the block's standardised observations."""
    nested = [np.array([np.stack(list(m)) if isinstance(m[0], np.ndarray) else m for m in row[c]], float)
              for c in ("transition", "means", "covariances")]
    names = list(row["names"])
    x = np.frombuffer(row["x"]).reshape(-1, len(names))[:, [names.index(f) for f in row["features"]]]
    scale = np.where(row["scale"] == 0, 1.0, row["scale"])  # a feature that was constant in training
    return hmm.GaussianHMM(np.array(row["start_prob"]), *nested), (x - row["center"]) / scale


def _best_moves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [_chain(_moves(*_parts(row), row["opens"]), _best_sum).ravel() for row in batch.to_dict("records")]
        yield batch[["model_key", "block"]].assign(moves=found)


def _edge_states(rows: pd.DataFrame) -> pd.DataFrame:
    """The states before and at the end of each block on the best path, from one small matrix per block."""
    rows = rows.sort_values("block")
    k = round(len(rows["moves"].iloc[0]) ** 0.5)
    score, back = np.zeros(k), []
    for moves in rows["moves"]:
        through = score[:, None] + moves.reshape(k, k)
        back.append(through.argmax(axis=0))
        score = through.max(axis=0)
    last = [int(score.argmax())]
    for best in reversed(back):
        last.append(int(best[last[-1]]))
    last.reverse()
    return rows[["model_key", "block"]].assign(before=last[:-1], last=last[1:])


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.to_dict("records"):
            model, z = _parts(row)
            start = model.start if row["opens"] else model.trans[row["before"]]
            dates = np.frombuffer(row["dates"], np.int64).astype("datetime64[D]")
            yield pd.DataFrame({"model_key": row["model_key"], "Ticker": row["Ticker"], "Date": dates.astype(object),
                                "state": hmm.viterbi(replace(model, start=start), z, row["last"]), RANK_BY: row["volatility"]})


def decode_blocks(blocks: DataFrame, models: DataFrame) -> DataFrame:
    """The most likely state path of every model over the packed blocks of its ticker.

    Columns as in ``regimes.decode_states``: model_key, Ticker, Date, state and volatility_30d.
    """
    opening = blocks.groupBy(F.col("Ticker").alias("ticker")).agg(F.min("block").alias("opening"))
    owned = blocks.join(models.join(opening, "ticker").withColumnRenamed("ticker", "Ticker"), "Ticker") \
        .withColumn("opens", F.col("block") == F.col("opening"))
    edges = owned.mapInPandas(_best_moves, "model_key string, block long, moves array<double>").groupBy("model_key") \
        .applyInPandas(_edge_states, "model_key string, block long, before int, last int")
    return owned.join(edges, ["model_key", "block"]).mapInPandas(
        _paths, f"model_key string, Ticker string, Date date, state int, {RANK_BY} double")
