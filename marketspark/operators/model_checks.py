"""Well-formedness checks of stored regime models, row by row on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CHECKS = ("shape", "scale", "probability", "covariance", "rank")
RESULT = T.StructType([
    T.StructField("model_key", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("problem", T.StringType()),
])


def _arr(v):
    return None if v is None else [x for x in v]


def first_problem(row) -> str | None:
    """The first failing check of one model row, or None."""
    feats, k = _arr(row["features"]), row["n_states"]
    center, scale, start = _arr(row["center"]), _arr(row["scale"]), _arr(row["start_prob"])
    trans, means, covs = _arr(row["transition"]), _arr(row["means"]), _arr(row["covariances"])
    ranks = _arr(row["state_rank"])
    try:
        d = len(feats)
        shape_ok = (k is not None and len(center) == d and len(scale) == d and len(start) == k
                    and len(trans) == k and all(len(r) == k for r in trans)
                    and len(means) == k and all(len(r) == d for r in means)
                    and len(covs) == k and all(len(m) == d and all(len(r) == d for r in m)
                                               for m in covs))
    except TypeError:
        shape_ok = False
    if not shape_ok:
        return "shape"
    if any(s is None or not s > 0 for s in scale):
        return "scale"
    start_a = np.array(start, dtype=float)
    trans_a = np.array([list(r) for r in trans], dtype=float)
    if (np.isnan(start_a).any() or np.isnan(trans_a).any() or (start_a < 0).any()
            or (trans_a < 0).any() or abs(start_a.sum() - 1) > 1e-6
            or (np.abs(trans_a.sum(axis=1) - 1) > 1e-6).any()):
        return "probability"
    for m in covs:
        c = np.array([list(r) for r in m], dtype=float)
        if not np.isfinite(c).all() or (np.abs(c - c.T) > 1e-9).any():
            return "covariance"
        try:
            np.linalg.cholesky(c)
        except np.linalg.LinAlgError:
            return "covariance"
    if ranks is None or len(ranks) != k:
        return "rank"
    given = sorted(int(r) for r in ranks if r is not None and not pd.isna(r))
    if given != list(range(len(given))):
        return "rank"
    return None


def _check_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        problems = [first_problem(row) for _, row in pdf.iterrows()]
        yield pd.DataFrame({"model_key": pdf["model_key"],
                            "ok": [p is None for p in problems], "problem": problems})


def validate_models(models: DataFrame) -> DataFrame:
    """model_key, ok and the first failing check (shape, scale, probability,
    covariance, rank) of every model row."""
    return models.mapInPandas(_check_batches, schema=RESULT)
