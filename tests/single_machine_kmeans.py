"""Single-machine k-means used by the tests: greedy k-means++ seeding and Lloyd.

Only for checking the distributed engine on small inputs.
"""

from __future__ import annotations

import numpy as np


def kmeanspp(X: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    n = len(X)
    trials = 2 + int(np.log(k))
    centres = [X[rng.integers(n)]]
    d2 = ((X - centres[0]) ** 2).sum(1)
    for _ in range(1, k):
        pot = d2.sum()
        if pot == 0:
            break
        cand = np.searchsorted(np.cumsum(d2), rng.random(trials) * pot)
        cand = np.clip(cand, 0, n - 1)
        best, best_pot, best_d2 = None, np.inf, None
        for c in cand:
            nd = np.minimum(d2, ((X - X[c]) ** 2).sum(1))
            if nd.sum() < best_pot:
                best, best_pot, best_d2 = c, nd.sum(), nd
        centres.append(X[best])
        d2 = best_d2
    return np.array(centres)


def lloyd(X: np.ndarray, C: np.ndarray, max_iter: int = 300) -> tuple[np.ndarray, np.ndarray, float]:
    for _ in range(max_iter):
        d2 = ((X[:, None, :] - C[None, :, :]) ** 2).sum(2)
        lab = d2.argmin(1)
        new = C.copy()
        for j in range(len(C)):
            m = lab == j
            if m.any():
                new[j] = X[m].mean(0)
        if np.allclose(new, C, rtol=0, atol=1e-12):
            C = new
            break
        C = new
    d2 = ((X[:, None, :] - C[None, :, :]) ** 2).sum(2)
    lab = d2.argmin(1)
    return C, lab, float(d2.min(1).sum())


def best_of(X: np.ndarray, k: int, restarts: int = 10, seed: int = 0) -> float:
    rng = np.random.default_rng(seed)
    return min(lloyd(X, kmeanspp(X, k, rng))[2] for _ in range(restarts))


def silhouette(X: np.ndarray, lab: np.ndarray, squared: bool = False) -> float:
    d = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(2))
    if squared:
        d = d * d
    s = np.zeros(len(X))
    clusters = np.unique(lab)
    for i in range(len(X)):
        own = lab[i]
        n_own = (lab == own).sum()
        if n_own <= 1:
            continue
        a = d[i, lab == own].sum() / (n_own - 1)
        b = min(d[i, lab == c].mean() for c in clusters if c != own)
        m = max(a, b)
        s[i] = 0.0 if m == 0 else (b - a) / m
    return float(s.mean())
