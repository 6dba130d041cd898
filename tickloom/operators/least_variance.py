"""Find non-negative weights, summing to 1, that minimize the variance of a portfolio of vectors.

The covariance of two rows is ``cov_scale`` times their dot product, and a row's variance is its squared norm. The
covariance matrix is never built. Instead, the dual problem is solved for the portfolio vector (the weighted sum of
the rows), which has the same dimension as one row. Given that vector, each row's weight can be computed
independently. The input is read twice per iteration and should be materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.operators.vectors import sum_over_blocks, to_matrix

_DUALITY_GAP_TOLERANCE = 0.002
_MAX_ITERATIONS = 300
_CURVED_DIRECTIONS = 256
_STEP_LENGTHS = 2.0 ** np.arange(-20, 4, 0.25)


def solve_min_variance_weights(
    df: DataFrame, width: int, cov_scale: float
) -> DataFrame:
    """Return the ``weight`` of each ``id``. The duality gap guarantees a variance within 0.2% of the minimum."""
    portfolio = np.zeros(width)
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(width, _CURVED_DIRECTIONS))
    ).Q
    for _ in range(_MAX_ITERATIONS):
        sums = sum_over_blocks(df, _dual_partial_sums, (portfolio, cov_scale, basis))
        (total, idio_var), implied, hessian_product = sums[0, :2], sums[1], sums[2:].T
        dual = cov_scale * portfolio @ portfolio + idio_var
        if (
            total
            and (cov_scale * implied @ implied + idio_var) * dual
            <= (1 + _DUALITY_GAP_TOLERANCE) * total**2
        ):
            break
        # Take a Newton step in the directions of greatest curvature, which are tracked across iterations.
        basis, curvatures = _nystrom_eigenpairs(basis, hessian_product)
        floor = 1 + curvatures[-1]
        descent = implied - portfolio
        direction = descent / floor + basis @ (
            basis.T @ descent * (1 / (1 + curvatures) - 1 / floor)
        )
        trials = portfolio[:, None] + np.outer(direction, _STEP_LENGTHS)
        duals = (
            cov_scale * (trials**2).sum(axis=0)
            + sum_over_blocks(df, _idiosyncratic_variances, (trials, cov_scale))[0]
        )
        portfolio = trials[:, duals.argmin()]
    else:
        raise RuntimeError(f"the weights didn't settle in {_MAX_ITERATIONS} steps")

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, _ = _weights(
                to_matrix(batch["vector"]), portfolio[:, None], cov_scale
            )
            yield pa.record_batch({"id": batch["id"], "weight": weights[:, 0] / total})

    return df.mapInArrow(compute_weights, "id bigint, weight double")


def _weights(
    block: np.ndarray, portfolios: np.ndarray, cov_scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's unnormalized weight for each portfolio vector, and the row's idiosyncratic variance."""
    idio_var = (1 - cov_scale) * (block**2).sum(axis=1, keepdims=True)
    return np.maximum(0, 1 - cov_scale * block @ portfolios) / idio_var, idio_var


def _idiosyncratic_variances(
    block: np.ndarray, shared: tuple[np.ndarray, float]
) -> np.ndarray:
    weights, idio_var = _weights(block, *shared)
    return idio_var.T @ weights**2


def _dual_partial_sums(
    block: np.ndarray, shared: tuple[np.ndarray, float, np.ndarray]
) -> np.ndarray:
    """Return a block's partial sums for the dual problem, stacked into one matrix.

    Row 0 holds the total weight and idiosyncratic variance, row 1 the portfolio vector implied by the weights,
    and the remaining rows the Hessian-vector products for the basis.
    """
    portfolio, cov_scale, basis = shared
    weights, idio_var = _weights(block, portfolio[:, None], cov_scale)
    held = weights[:, 0] > 0
    totals = np.pad(
        [weights.sum(), (idio_var * weights**2).sum()], (0, len(portfolio) - 2)
    )
    return np.vstack(
        [
            totals,
            weights.T @ block,
            (block[held] @ basis * cov_scale / idio_var[held]).T @ block[held],
        ]
    )


def _nystrom_eigenpairs(
    basis: np.ndarray, product: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvectors and eigenvalues of the Nystrom approximation of A, given ``product = A @ basis``."""
    shift = 1e-10 * (1 + np.linalg.norm(product))
    product = product + shift * basis
    factor = np.linalg.solve(np.linalg.cholesky(basis.T @ product), product.T).T
    eigenvectors, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    return eigenvectors, singular_values**2
