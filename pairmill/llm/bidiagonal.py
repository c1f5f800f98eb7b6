"""Compute the singular values and right singular vectors of a small square matrix via bidiagonalization.

Householder reflections reduce the matrix to bidiagonal form (Golub and Kahan, 1965). The differential
quotient-difference algorithm with shifts (dqds) finds its squared singular values to high relative accuracy (Fernando
and Parlett, 1994). A twisted factorization then gives each vector in linear time (Dhillon and Parlett, 2004).
The Gram matrix is never formed, since that would lose the small singular values to rounding error.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPSILON = float(np.finfo(float).eps)
# Eigenvectors need explicit orthogonalization when the relative gap between their eigenvalues is below this.
_CLUSTER_TOLERANCE = 1e-3
_INVERSE_ITERATIONS = 4


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector that reflects ``vector`` onto the first axis, or zeros if already aligned."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factor ``matrix = U B V^T`` and return the diagonal of B, its superdiagonal, and the orthogonal matrix V."""
    work = matrix.astype(float)
    basis = np.eye(len(matrix))
    for step in range(len(work) - 1):
        normal = _householder_vector(work[step:, step])
        work[step:, step:] -= np.outer(2 * normal, normal @ work[step:, step:])
        normal = _householder_vector(work[step, step + 1 :])
        for submatrix in (work[step:, step + 1 :], basis[:, step + 1 :]):
            submatrix -= np.outer(submatrix @ normal, 2 * normal)
    return np.diag(work).copy(), np.diag(work, 1).copy(), basis


def _dqds_sweep(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Return the qd array with eigenvalues reduced by ``shift``, or None if it exceeds the smallest eigenvalue."""
    next_q, next_e, pivot = [], [], q[0] - shift
    for off_diag, diag in zip(e, q[1:]):
        if pivot < 0:
            return None
        total = pivot + off_diag
        next_q.append(total)
        next_e.append(diag * (off_diag / total))
        pivot = diag * (pivot / total) - shift
    return None if pivot < 0 else ([*next_q, pivot], next_e)


def _leading_pivots(q: list[float], e: list[float], total_shift: float) -> list[float]:
    """Return the pivots of a zero-shift sweep, up to the first off-diagonal too small to affect any eigenvalue."""
    pivots = [q[0]]
    for off_diag, diag in zip(e, q[1:]):
        if off_diag <= EPSILON**2 * (total_shift + pivots[-1]):
            break
        pivots.append(diag * (pivots[-1] / (pivots[-1] + off_diag)))
    return pivots


def _candidate_shifts(pivots: list[float]) -> list[float]:
    """Return shifts to try, largest first. The smallest eigenvalue lies in ``[1 / sum(1 / pivots), min(pivots)]``."""
    if not (upper := min(pivots)):
        return [0.0]
    lower = (
        upper / sum(upper / pivot for pivot in pivots) * (1 - 4 * len(pivots) * EPSILON)
    )
    return [*([upper / 2] if upper / 2 > lower else []), lower, lower / 2, 0.0]


def dqds(diagonal: np.ndarray, superdiagonal: np.ndarray) -> np.ndarray:
    """Return the squared singular values of an upper bidiagonal matrix in descending order."""
    eigenvalues = []
    blocks = [((diagonal**2).tolist(), (superdiagonal**2).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        if not e:
            eigenvalues.append(total_shift + q[0])
            continue
        pivots = _leading_pivots(q, e, total_shift)
        if (split := len(pivots)) < len(q):
            blocks += [
                (q[:split], e[: split - 1], total_shift),
                (q[split:], e[split:], total_shift),
            ]
            continue
        for shift in _candidate_shifts(pivots):
            if shifted_qd := _dqds_sweep(q, e, shift):
                blocks.append((*shifted_qd, total_shift + shift))
                break
    return np.sort(eigenvalues)[::-1]


@dataclass(frozen=True)
class TwistedFactorization:
    """The factorization ``B^T B - shift * I = N D N^T``, eliminating from the top and bottom towards row ``twist``."""

    twist: int
    multipliers: list[float]
    pivots: list[float]

    @classmethod
    def of(
        cls, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float
    ) -> TwistedFactorization:
        """Factor with the twist where the final pivot is smallest, i.e. where the eigenvector for ``shift`` peaks."""
        q = (diagonal**2).tolist()
        e = (superdiagonal**2).tolist()
        tiny = EPSILON * shift
        top_pivots, top_aux = [], [-shift]
        for diag, off_diag in zip(q, e):
            top_pivots.append(diag + top_aux[-1] or tiny)
            top_aux.append(top_aux[-1] / top_pivots[-1] * off_diag - shift)
        bottom_pivots, bottom_aux = [], [q[-1] - shift]
        for diag, off_diag in zip(q[-2::-1], e[::-1]):
            bottom_pivots.append(off_diag + bottom_aux[-1] or tiny)
            bottom_aux.append(bottom_aux[-1] / bottom_pivots[-1] * diag - shift)
        twist_pivots = np.add(top_aux, bottom_aux[::-1]) + shift
        twist = int(np.abs(twist_pivots).argmin())
        pivots_before = top_pivots[:twist]
        pivots_after = bottom_pivots[::-1][twist:]
        multipliers = (
            diagonal[:-1] * superdiagonal / np.array(pivots_before + pivots_after)
        )
        return cls(
            twist,
            multipliers.tolist(),
            [*pivots_before, twist_pivots[twist] or tiny, *pivots_after],
        )

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve ``N D N^T x = rhs`` by substituting inwards to the twist index, then back outwards."""
        values = rhs.tolist()
        steps = [(row, row + 1, self.multipliers[row]) for row in range(self.twist)]
        steps += [
            (row, row - 1, self.multipliers[row - 1])
            for row in range(len(values) - 1, self.twist, -1)
        ]
        for outer, inner, multiplier in steps:
            values[inner] -= multiplier * values[outer]
        values = [value / pivot for value, pivot in zip(values, self.pivots)]
        for outer, inner, multiplier in reversed(steps):
            values[outer] -= multiplier * values[inner]
        return np.array(values)

    def eigenvector(self) -> np.ndarray:
        """Return the approximate eigenvector, whose residual is zero in every row except the twist."""
        return self.solve(
            np.eye(1, len(self.pivots), self.twist)[0] * self.pivots[self.twist]
        )


def _orthonormalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalize ``vector`` against the orthonormal rows of ``basis`` and scale it to unit length."""
    vector = vector / np.abs(vector).max()
    for _ in range(2):
        vector = vector - basis.T @ (basis @ vector)
    return vector / np.linalg.norm(vector)


def eigenvectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Return orthonormal eigenvectors of ``B^T B``, one row for each of its leading positive ``eigenvalues``.

    A repeated or clustered eigenvalue would reproduce an earlier vector, so its factorization is used for
    inverse iteration instead, reorthogonalizing against the vectors already computed.
    """
    vectors = np.zeros((len(eigenvalues), len(diagonal)))
    rng = np.random.default_rng(0)
    for i, value in enumerate(eigenvalues.tolist()):
        cluster = vectors[:i][eigenvalues[:i] - value <= _CLUSTER_TOLERANCE * value]
        if not len(cluster):
            vectors[i] = _orthonormalize(
                TwistedFactorization.of(diagonal, superdiagonal, value).eigenvector(),
                cluster,
            )
            continue
        # Perturb the shift so all directions in the eigenspace grow at the same rate and none dominates.
        factorization = TwistedFactorization.of(
            diagonal, superdiagonal, value * (1 + 64 * EPSILON)
        )
        vector = _orthonormalize(rng.standard_normal(len(diagonal)), vectors[:i])
        for _ in range(_INVERSE_ITERATIONS):
            vector = _orthonormalize(factorization.solve(vector * value), vectors[:i])
        vectors[i] = vector
    return vectors


def principal_axes(
    matrix: np.ndarray, num_axes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a square matrix's squared singular values (descending) and its top ``num_axes`` right singular vectors.

    Values within rounding error of zero get no vector. Each vector is a row whose largest-magnitude entry is positive.
    """
    if not (scale := np.abs(matrix).max(initial=0)):
        return np.zeros(len(matrix)), np.zeros((0, len(matrix)))
    diagonal, superdiagonal, basis = bidiagonalise(matrix / scale)
    eigenvalues = dqds(diagonal, superdiagonal)
    top_eigenvalues = eigenvalues[
        eigenvalues > eigenvalues[0] * (16 * len(eigenvalues) * EPSILON) ** 2
    ][:num_axes]
    axes = eigenvectors(diagonal, superdiagonal, top_eigenvalues) @ basis.T
    largest_entries = axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)]
    return eigenvalues * scale**2, axes * np.sign(largest_entries)[:, None]
