"""Symmetric eigendecomposition by spectral divide and conquer.

The polar factor of ``matrix - shift * I`` is +1 on eigenvectors with eigenvalues above the shift
and -1 on those below, which gives a projector onto either set. This splits the space into two
invariant subspaces, which are split recursively (Nakatsukasa and Higham, "Stable and Efficient
Spectral Divide and Conquer Algorithms for the Symmetric Eigenvalue Decomposition and the SVD",
2013). Only matrix products and QR factorizations are used.
"""

from __future__ import annotations

import math

import numpy as np

from cytotally.errors import NotConverged

EPSILON = np.finfo(np.float64).eps

_MAX_HALLEY_STEPS = 12
_MAX_SHIFTS = 20


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a square matrix.

    Uses the QR-based dynamically weighted Halley (QDWH) iteration. Each step uses ``lower_bound``,
    a bound on the iterate's singular values, to choose the weights that increase them fastest.
    Six steps raise the bound from double-precision machine epsilon to 1.
    """
    size = len(matrix)
    iterate = matrix / np.linalg.norm(matrix)
    lower_bound = EPSILON
    for _ in range(_MAX_HALLEY_STEPS):
        gamma = (4 * (1 - lower_bound**2) / lower_bound**4) ** (1 / 3)
        root = math.sqrt(1 + gamma)
        a = (
            root
            + math.sqrt(
                8 - 4 * gamma + 8 * (2 - lower_bound**2) / (lower_bound**2 * root)
            )
            / 2
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([math.sqrt(c) * iterate, np.eye(size)])).Q
        next_iterate = (
            b / c * iterate + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        )
        delta = np.linalg.norm(next_iterate - iterate)
        iterate = next_iterate
        lower_bound = min(
            1.0, lower_bound * (a + b * lower_bound**2) / (1 + c * lower_bound**2)
        )
        if 1 - lower_bound < 10 * EPSILON and delta**3 < EPSILON:
            break
    return iterate


def eigenpairs(
    matrix: np.ndarray, n_pairs: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``n_pairs`` eigenvalues, descending, and their unit eigenvectors as columns.

    Subspaces that contain none of these are not split further. Repeated eigenvalues get an
    orthonormal basis of their eigenspace. Each vector's largest-magnitude entry is positive.
    """
    n_pairs = len(matrix) if n_pairs is None else min(n_pairs, len(matrix))
    tolerance = 10 * math.sqrt(len(matrix)) * EPSILON * np.linalg.norm(matrix)
    rng = np.random.default_rng(0)
    converged = []
    pending = [(matrix, np.eye(len(matrix)))]
    while len(converged) < n_pairs:
        block, basis = pending.pop()
        if np.linalg.norm(block - np.diag(block.diagonal())) <= tolerance:
            converged.extend(basis.T[np.argsort(-block.diagonal(), kind="stable")])
            continue
        for subspace in _split_spectrum(block, tolerance, rng):
            projected = subspace.T @ block @ subspace
            pending.append(((projected + projected.T) / 2, basis @ subspace))
    signed = [
        vector * np.sign(vector[np.abs(vector).argmax()])
        for vector in converged[:n_pairs]
    ]
    vectors = np.reshape(signed, (n_pairs, len(matrix))).T
    return (vectors * (matrix @ vectors)).sum(axis=0), vectors


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Choose a shift and return orthonormal bases of the invariant subspaces below and above it.

    The median of the diagonal is tried first because it tends to bisect the spectrum. If it lies
    outside the spectrum or equals an eigenvalue, random shifts near the mean are tried instead.
    """
    size, identity = len(block), np.eye(len(block))
    mean = block.trace() / size
    spread = np.linalg.norm(block - mean * identity) / size
    fallback_shifts = mean + spread * rng.uniform(-1, 1, _MAX_SHIFTS)
    for shift in (np.median(block.diagonal()), *fallback_shifts):
        projector = (polar_factor(block - shift * identity) + identity) / 2
        rank = round(projector.trace())
        sketch = np.linalg.qr(projector @ rng.standard_normal((size, rank))).Q
        basis = np.linalg.qr(projector @ sketch, mode="complete").Q
        above, below = basis[:, :rank], basis[:, rank:]
        if 0 < rank < size and np.linalg.norm(below.T @ block @ above) <= tolerance:
            return below, above
    raise NotConverged(f"No shift splits an invariant subspace of {size} dimensions.")
