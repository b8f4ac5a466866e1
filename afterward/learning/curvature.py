"""Sparse Hessian of a model's loss, and Newton steps for L1 and L2 regularisation.

Two one-hot features share an entry only if they co-occur in a row, so the number of entries for a categorical
column grows linearly with its cardinality, not quadratically.
"""

from dataclasses import dataclass

import numpy as np

# Added to the scaled Hessian's diagonal to keep it invertible. It affects the iterates, not the optimum.
DAMPING = 1e-14
# Systems up to this size are solved directly, larger ones by conjugate gradients to this relative residual.
MAX_DIRECT_SOLVE_SIZE = 400
RESIDUAL_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Curvature:
    """A sparse symmetric matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_triangle(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> "Curvature":
        """Build a symmetric matrix from one triangle by mirroring its off-diagonal entries."""
        off_diag = rows != columns
        return cls(
            np.append(rows, columns[off_diag]),
            np.append(columns, rows[off_diag]),
            np.append(values, values[off_diag]),
        )

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], len(vector))

    def plus_diagonal(self, diagonal: np.ndarray) -> "Curvature":
        idx = np.arange(len(diagonal))
        return Curvature(
            np.append(self.rows, idx),
            np.append(self.columns, idx),
            np.append(self.values, diagonal),
        )

    def among(self, mask: np.ndarray) -> "Curvature":
        """Return the submatrix of the rows and columns selected by a boolean mask."""
        selected = mask[self.rows] & mask[self.columns]
        new_index = np.cumsum(mask) - 1
        return Curvature(
            new_index[self.rows[selected]],
            new_index[self.columns[selected]],
            self.values[selected],
        )

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the linear system, using diagonal scaling and damping to handle badly scaled or collinear features."""
        size = len(rhs)
        scale = np.sqrt(
            np.bincount(
                self.rows, self.values * (self.rows == self.columns), size
            ).clip(min=DAMPING)
        )
        scaled = Curvature(
            self.rows,
            self.columns,
            self.values / scale[self.rows] / scale[self.columns],
        )
        scaled = scaled.plus_diagonal(np.full(size, DAMPING))
        if size > MAX_DIRECT_SOLVE_SIZE:
            return scaled._conjugate_gradients(rhs / scale) / scale
        dense = np.bincount(scaled.rows * size + scaled.columns, scaled.values).reshape(
            size, size
        )
        return np.linalg.solve(dense, rhs / scale) / scale

    def _conjugate_gradients(self, rhs: np.ndarray) -> np.ndarray:
        solution = np.zeros(len(rhs))
        residual = rhs
        direction = rhs
        for _ in range(4 * len(rhs)):
            if (residual_norm_sq := residual @ residual) <= RESIDUAL_TOLERANCE**2 * (
                rhs @ rhs
            ):
                break
            matvec = self @ direction
            step_size = residual_norm_sq / (direction @ matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            direction = residual + residual @ residual / residual_norm_sq * direction
        return solution


def l2_step(
    weights: np.ndarray,
    gradient: np.ndarray,
    curvature: Curvature,
    strengths: np.ndarray,
) -> np.ndarray:
    """Return the step that minimises the quadratic model plus half the weighted sum of squared coefficients."""
    return curvature.plus_diagonal(strengths).solve(-gradient - strengths * weights)


def l1_step(
    weights: np.ndarray,
    gradient: np.ndarray,
    curvature: Curvature,
    strengths: np.ndarray,
) -> np.ndarray:
    """Return the step that minimises the quadratic model plus a weighted L1 penalty.

    Uses a block version of feature-sign search (Lee, Battle, Raina and Ng, 2006). For fixed signs, the minimum
    solves a linear system. Coefficients that would cross zero leave the active set. At the minimum, inactive
    coefficients enter it if their gradient magnitude exceeds their penalty strength.
    """

    def objective(point: np.ndarray) -> float:
        return (point - weights) @ (
            gradient + curvature @ (point - weights) / 2
        ) + strengths @ np.abs(point)

    solution, signs = weights, np.sign(weights) * (strengths > 0)
    for _ in range(20 * len(weights)):
        active = (signs != 0) | (strengths == 0)
        subgradient = gradient + curvature @ (solution - weights) + strengths * signs
        direction = np.zeros(len(weights))
        direction[active] = curvature.among(active).solve(-subgradient[active])

        crossing = np.flatnonzero((solution + direction) * signs < 0)
        if crossing.size:
            # Stepping to the first zero crossing always lowers the objective. A longer step, with the crossed
            # coefficients clamped to 0, often does too.
            breakpoints = -solution[crossing] / direction[crossing]
            candidates = {
                step_size: solution + step_size * direction
                for step_size in (1.0, np.median(breakpoints), breakpoints.min())
            }
            for step_size, point in candidates.items():
                point[crossing[breakpoints <= step_size]] = 0
            step_size = min(
                candidates, key=lambda step_size: objective(candidates[step_size])
            )
            solution, signs[crossing[breakpoints <= step_size]] = (
                candidates[step_size],
                0,
            )
            continue
        solution = solution + direction
        neg_gradient = -(gradient + curvature @ (solution - weights))
        to_activate = ~active & (np.abs(neg_gradient) > strengths * (1 + 1e-7))
        if not to_activate.any():
            break
        signs[to_activate] = np.sign(neg_gradient[to_activate])
    return solution - weights
