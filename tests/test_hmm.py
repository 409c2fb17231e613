"""HMM kernels against brute-force enumeration and planted regimes."""

import itertools
from collections import Counter

import numpy as np
import pytest

from marketspark.operators import hmm


def _tiny(rng):
    k, d = 2, 2
    return hmm.GaussianHMM(np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]]),
                           rng.normal(size=(k, d)), np.array([np.eye(d) * 0.5, np.eye(d) * 2.0]))


def test_viterbi_and_likelihood_match_enumeration():
    rng = np.random.default_rng(3)
    model = _tiny(rng)
    z = rng.normal(size=(8, 2))
    log_b = hmm.log_densities(z, model.means, model.covs)
    scores = {}
    for path in itertools.product(range(2), repeat=8):
        s = np.log(model.start[path[0]]) + log_b[0, path[0]]
        s += sum(np.log(model.trans[path[t - 1], path[t]]) + log_b[t, path[t]] for t in range(1, 8))
        scores[path] = s
    best = max(scores, key=scores.get)
    assert tuple(hmm.viterbi(model, z)) == best
    assert hmm.log_likelihood(model, z) == pytest.approx(np.logaddexp.reduce(list(scores.values())))


def _planted(rng, t_len=1500):
    k = 5
    trans = np.full((k, k), 0.01)
    np.fill_diagonal(trans, 0.96)
    states = [0]
    for _ in range(1, t_len):
        states.append(rng.choice(k, p=trans[states[-1]]))
    states = np.array(states)
    z = np.arange(k)[states, None] * np.array([3.0, -2.0, 0.0]) + rng.normal(size=(t_len, 3)) * 0.5
    z[:, 2] = (states >= 3).astype(float)  # a binary feature, constant inside states
    return z, states


def test_planted_regimes_recovered():
    rng = np.random.default_rng(11)
    z, states = _planted(rng)
    init = hmm.counted_model(z, hmm.quantile_states(z[:, 0], 5), 5)
    model, ll = hmm.fit(z, init, 100)
    assert ll >= hmm.log_likelihood(init, z)
    path = hmm.viterbi(model, z)
    agree = sum(Counter(path[states == s]).most_common(1)[0][1] for s in range(5)) / len(z)
    assert agree > 0.95
    for cov in model.covs:
        np.linalg.cholesky(cov)
        assert np.allclose(cov, cov.T)
    assert np.allclose(model.trans.sum(axis=1), 1) and model.start.sum() == pytest.approx(1)


def test_rank_and_scaler_rules():
    values = np.array([0.03, 0.03, 0.01, 0.02])
    states = np.array([0, 0, 2, 4])
    assert hmm.rank_by(values, states, 5) == [2, None, 0, None, 1]
    center, scale = hmm.standardise(np.array([[1.0, 7.0], [2.0, 7.0], [3.0, 7.0]]))
    assert center.tolist() == [2.0, 7.0]
    assert scale[0] == pytest.approx(0.816497, abs=1e-6) and scale[1] == 1.0


def test_runs_of_rows_keep_unlikely_states_apart():
    """A state that all rows speak against still has its messages where the series cannot leave it."""
    b = np.tile([1e-5, 1.0], (400, 1))
    model = hmm.GaussianHMM(np.array([1.0, 0.0]), np.eye(2), np.zeros((2, 1)), np.ones((2, 1, 1)))
    got, want = hmm._scan_messages(model, b, np.ones(2)), hmm._sequential_messages(model, b, np.ones(2))
    assert got is not None
    np.testing.assert_allclose(got[0], want[0], atol=1e-12)
    np.testing.assert_allclose(got[2], 400 * np.log(1e-5), rtol=1e-12)
