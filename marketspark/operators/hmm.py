"""Gaussian hidden Markov model kernels (NumPy), run per series on executors.

These are the per-group bodies of the Spark regime jobs: Spark groups the
observation rows of one series into one task (``applyInPandas`` /
``cogroup``), and these functions work on that group's arrays. A series has
one row per trading day, so a group is bounded by the length of the calendar.

Notation: T observations z (T x D), K states, start probabilities pi (K),
transition matrix A (K x K, row = from state), means mu (K x D) and full
covariances S (K x D x D). Densities are evaluated in log space through
Cholesky factors; forward and backward passes are scaled per step
(Rabiner, Proc. IEEE 77(2), 1989).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LOG_2PI = float(np.log(2.0 * np.pi))
# Diagonal added to every covariance estimate, keeping it positive definite
# when a feature is (nearly) constant inside a state.
MIN_COVAR = 1e-3
# Stop when an iteration improves the log-likelihood by less than this.
TOLERANCE = 1e-2


@dataclass
class GaussianHMM:
    start: np.ndarray
    trans: np.ndarray
    means: np.ndarray
    covs: np.ndarray

    @property
    def n_states(self) -> int:
        return len(self.start)


def _log(x: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(x)


def log_densities(z: np.ndarray, means: np.ndarray, covs: np.ndarray) -> np.ndarray:
    """T x K matrix of log N(z_t; mu_k, S_k)."""
    t, d = z.shape
    out = np.empty((t, len(means)))
    for k in range(len(means)):
        chol = np.linalg.cholesky(covs[k])
        y = np.linalg.inv(chol) @ (z - means[k]).T
        log_det = 2.0 * np.log(np.diag(chol)).sum()
        out[:, k] = -0.5 * (d * _LOG_2PI + log_det + (y * y).sum(axis=0))
    return out


def viterbi(model: GaussianHMM, z: np.ndarray, last: int | None = None) -> np.ndarray:
    """Most likely state path (ties go to the lower state number), ending in state ``last`` if given."""
    log_b = log_densities(z, model.means, model.covs)
    log_a = _log(model.trans)
    t_len, k = log_b.shape
    back = np.zeros((t_len, k), dtype=np.int64)
    delta = _log(model.start) + log_b[0]
    for t in range(1, t_len):
        scores = delta[:, None] + log_a
        back[t] = np.argmax(scores, axis=0)
        delta = scores[back[t], np.arange(k)] + log_b[t]
    path = np.empty(t_len, dtype=np.int64)
    path[-1] = int(np.argmax(delta)) if last is None else last
    for t in range(t_len - 1, 0, -1):
        path[t - 1] = back[t, path[t]]
    return path


def _scaled_emissions(log_b: np.ndarray):
    shift = log_b.max(axis=1, keepdims=True)
    return np.exp(log_b - shift), shift[:, 0]


def forward(model: GaussianHMM, log_b: np.ndarray):
    """Scaled forward pass: (alpha, scale factors, log-likelihood)."""
    b, shift = _scaled_emissions(log_b)
    t_len, k = b.shape
    alpha = np.empty((t_len, k))
    scale = np.empty(t_len)
    a = model.start * b[0]
    for t in range(t_len):
        if t:
            a = (alpha[t - 1] @ model.trans) * b[t]
        s = a.sum()
        if s <= 0 or not np.isfinite(s):
            return alpha, scale, float("-inf")
        alpha[t] = a / s
        scale[t] = s
    return alpha, scale, float(np.log(scale).sum() + shift.sum())


def filtered(model: GaussianHMM, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the rows so far say: the state probabilities at each row (T x K), and the
    log density of each row given those before it.

    Computed in logarithms, so probabilities sum to 1 however unlikely an observation is.
    """
    log_b, log_a = log_densities(z, model.means, model.covs), _log(model.trans)
    out, density, at = np.empty_like(log_b), np.empty(len(z)), _log(model.start)
    for t in range(len(z)):
        if t:
            at = np.logaddexp.reduce(at[:, None] + log_a, axis=0)
        at = at + log_b[t]
        density[t] = np.logaddexp.reduce(at)
        at -= density[t]
        out[t] = np.exp(at)
    return out / out.sum(axis=1, keepdims=True), density


def log_likelihood(model: GaussianHMM, z: np.ndarray) -> float:
    """Log density of the whole sequence, summed over all state paths."""
    return forward(model, log_densities(z, model.means, model.covs))[2]


def _scan_messages(model: GaussianHMM, b: np.ndarray, after: np.ndarray):
    """Normalised forward and backward messages and the log-likelihood (of the
    shifted emissions), or ``None`` where a message underflows.

    The rows are cut into about sqrt(T) runs of equal length. Each run's step
    matrices A diag(b_t) are multiplied, all runs at once; chaining these
    products gives the messages at the edges of the runs, and a second pass
    fills in those between, again for all runs at once. So T rows take about
    3 sqrt(T) small steps. ``after`` is the message that reaches the last row.
    """
    t_len, k = b.shape
    length = max(1, int(np.ceil(np.sqrt(t_len))))
    runs = -(-t_len // length)
    steps = np.empty((runs * length, k, k))
    steps[:t_len] = model.trans * b[:, None, :]
    steps[0] = np.diag(b[0])  # no transition leads into the first row
    steps[t_len:] = np.eye(k)
    steps = np.ascontiguousarray(steps.reshape(runs, length, k, k).swapaxes(0, 1))

    # products with rows that sum to 1, and the logarithms of what was divided out
    prod, log_rows = np.repeat(np.eye(k)[None], runs, axis=0), np.zeros((runs, k))
    with np.errstate(divide="ignore", invalid="ignore"):
        for step in steps:
            prod = prod @ step
            total = prod.sum(axis=2)
            prod /= np.where(total > 0, total, 1.0)[:, :, None]
            log_rows += np.log(total)
        entering, leaving = np.empty((runs, k)), np.empty((runs, k))
        at, back = model.start, after
        for r in range(runs):
            entering[r] = at
            weight = _log(at) + log_rows[r]
            at = np.exp(weight - weight.max()) @ prod[r]
            at = at / at.sum()
        for r in range(runs - 1, -1, -1):
            leaving[r] = back
            weight = _log(prod[r] @ back) + log_rows[r]
            back = np.exp(weight - weight.max())
            back = back / back.sum()

        alpha, beta, scale = np.empty((length, runs, k)), np.empty((length, runs, k)), np.empty((length, runs))
        at, back = entering[:, None, :], leaving[:, :, None]
        for i in range(length):
            at = at @ steps[i]
            scale[i] = at.sum(axis=2)[:, 0]
            at = at / scale[i][:, None, None]
            alpha[i] = at[:, 0]
        for i in range(length - 1, -1, -1):
            back = back / back.sum(axis=1, keepdims=True)
            beta[i] = back[:, :, 0]
            back = steps[i] @ back
        ll = float(np.log(scale.T.ravel()[:t_len]).sum())
    alpha, beta = (m.swapaxes(0, 1).reshape(-1, k)[:t_len] for m in (alpha, beta))
    if not (np.isfinite(ll) and np.isfinite(alpha).all() and np.isfinite(beta).all()):
        return None
    return alpha, beta, ll


def _sequential_messages(model: GaussianHMM, b: np.ndarray, after: np.ndarray):
    """The same messages by the step-by-step scaled recursions (Rabiner)."""
    t_len, k = b.shape
    alpha = np.empty((t_len, k))
    scale = np.empty(t_len)
    a = model.start * b[0]
    for t in range(t_len):
        if t:
            a = (alpha[t - 1] @ model.trans) * b[t]
        s = a.sum()
        if s <= 0 or not np.isfinite(s):
            return None
        alpha[t] = a / s
        scale[t] = s
    beta = np.empty((t_len, k))
    beta[-1] = after
    for t in range(t_len - 1, 0, -1):
        beta[t - 1] = (model.trans @ (b[t] * beta[t])) / scale[t]
    beta /= beta.sum(axis=1, keepdims=True)
    return alpha, beta, float(np.log(scale).sum())


def expected_counts(model: GaussianHMM, z: np.ndarray, after: np.ndarray | None = None):
    """State posteriors (T x K), expected transition counts (K x K) and the
    log-likelihood. Messages come from the scan over runs of rows, or from the
    sequential recursions where one underflows there. ``after`` is the
    backward message of rows that follow ``z``, if any do."""
    log_b = log_densities(z, model.means, model.covs)
    b, shift = _scaled_emissions(log_b)
    after = np.ones(model.n_states) if after is None else after
    msgs = _scan_messages(model, b, after) or _sequential_messages(model, b, after)
    if msgs is None:
        return None, None, float("-inf")
    alpha, beta, ll = msgs
    gamma = alpha * beta
    gamma /= gamma.sum(axis=1, keepdims=True)
    # xi_t(i, j) ~ alpha_(t-1)(i) A(i, j) b_t(j) beta_t(j), each t scaled to sum 1
    ahead = b[1:] * beta[1:]
    total = ((alpha[:-1] @ model.trans) * ahead).sum(axis=1)
    xi = model.trans * ((alpha[:-1] / np.where(total > 0, total, 1.0)[:, None]).T @ ahead)
    return gamma, xi, ll + float(shift.sum())


def _m_step(model: GaussianHMM, z: np.ndarray, gamma: np.ndarray, xi: np.ndarray) -> GaussianHMM:
    k, d = model.means.shape
    start = gamma[0] / gamma[0].sum()
    rows = xi.sum(axis=1, keepdims=True)
    trans = np.where(rows > 0, xi / np.where(rows > 0, rows, 1.0), model.trans)
    weight = gamma.sum(axis=0)
    means = model.means.copy()
    covs = model.covs.copy()
    for s in range(k):
        if weight[s] < 1e-8:
            continue
        means[s] = gamma[:, s] @ z / weight[s]
        diff = z - means[s]
        cov = (gamma[:, s, None] * diff).T @ diff / weight[s]
        cov = 0.5 * (cov + cov.T) + MIN_COVAR * np.eye(d)
        covs[s] = cov
    return GaussianHMM(start, trans, means, covs)


def quantile_states(values: np.ndarray, k: int) -> np.ndarray:
    """State of each row from the rank of ``values``: k equal-count bins."""
    order = np.argsort(values, kind="stable")
    states = np.empty(len(values), dtype=np.int64)
    states[order] = (np.arange(len(values)) * k) // max(len(values), 1)
    return states


def counted_model(z: np.ndarray, states: np.ndarray, k: int) -> GaussianHMM:
    """An HMM counted from a labelled sequence: state frequencies as start,
    transition frequencies (one pseudo-count per cell), per-state means and
    covariances plus ``MIN_COVAR`` on the diagonal."""
    d = z.shape[1]
    freq = np.bincount(states, minlength=k).astype(float)
    start = freq / freq.sum()
    counts = np.ones((k, k))
    np.add.at(counts, (states[:-1], states[1:]), 1.0)
    trans = counts / counts.sum(axis=1, keepdims=True)
    pooled = np.cov(z.T, bias=True).reshape(d, d) if len(z) > 1 else np.eye(d)
    means = np.zeros((k, d))
    covs = np.zeros((k, d, d))
    for s in range(k):
        rows = z[states == s]
        if len(rows) == 0:
            means[s] = z.mean(axis=0)
            covs[s] = pooled + MIN_COVAR * np.eye(d)
            continue
        means[s] = rows.mean(axis=0)
        cov = np.cov(rows.T, bias=True).reshape(d, d) if len(rows) > 1 else np.zeros((d, d))
        covs[s] = cov + MIN_COVAR * np.eye(d)
    return GaussianHMM(start, trans, means, covs)


def fit(z: np.ndarray, init: GaussianHMM, max_iter: int = 100,
        tol: float = TOLERANCE) -> tuple[GaussianHMM, float]:
    """Baum-Welch from ``init``; returns the best model seen and its log-likelihood.

    Every E-step scores the current parameters, so the result is never worse
    than ``init``.
    """
    model, best, best_ll, prev = init, init, float("-inf"), float("-inf")
    for _ in range(max_iter + 1):
        gamma, xi, ll = expected_counts(model, z)
        if ll > best_ll:
            best, best_ll = model, ll
        if gamma is None or ll - prev < tol:
            break
        prev = ll
        model = _m_step(model, z, gamma, xi)
    return best, best_ll


def rank_by(values: np.ndarray, states: np.ndarray, k: int) -> list:
    """Rank of each state by the mean of ``values`` over its rows (0 = lowest,
    ties by state number); None for states no row decodes to."""
    visited = [(float(values[states == s].mean()), s) for s in range(k) if (states == s).any()]
    ranks: list = [None] * k
    for r, (_, s) in enumerate(sorted(visited)):
        ranks[s] = r
    return ranks


def standardise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column means and population standard deviations (1 for a constant column)."""
    center = x.mean(axis=0)
    scale = x.std(axis=0)
    tiny = scale <= 1e-12 * np.maximum(1.0, np.abs(center))
    return center, np.where(tiny, 1.0, scale)
