"""Small dense linear algebra on one covariance matrix per row, stored as a flat array."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute and relative (to the largest eigenvalue) thresholds. An eigenvalue below either is treated as zero.
MIN_EIGENVALUE = 1e-18
MIN_EIGENVALUE_SHARE = 1e-12


def covariance_matrix(columns: Sequence[Column | str]) -> Column:
    """Aggregate ``columns`` into their sample covariance matrix. Spark computes each symmetric pair once."""
    indices = range(len(columns))
    upper_triangle = {
        (row, col): F.covar_samp(columns[row], columns[col])
        for row in indices
        for col in indices
        if row <= col
    }
    return F.array(
        *(
            upper_triangle[min(row, col), max(row, col)]
            for row in indices
            for col in indices
        )
    )


def whitening_matrix(covariance: Column | str) -> Column:
    """Return a row-major matrix W such that W'W is the pseudo-inverse of ``covariance``."""

    @F.pandas_udf("array<double>")
    def whiten(matrices: pd.Series) -> pd.Series:
        eigenvalues, eigenvectors = np.linalg.eigh(_stack_matrices(matrices))
        is_nonzero = (eigenvalues >= MIN_EIGENVALUE) & (
            eigenvalues >= MIN_EIGENVALUE_SHARE * eigenvalues[:, -1:]
        )
        scaled = (
            eigenvectors
            / np.sqrt(np.where(is_nonzero, eigenvalues, np.inf))[:, None, :]
        )
        return pd.Series(list(scaled.transpose(0, 2, 1).reshape(len(matrices), -1)))

    return whiten(covariance)


def solve_symmetric(
    matrix: Column | str, rhs: Column | str, min_eigenvalue: float
) -> Column:
    """Solve ``matrix`` x = ``rhs`` for x; null if the matrix has an eigenvalue below ``min_eigenvalue``."""

    @F.pandas_udf("array<double>")
    def solve(matrices: pd.Series, rhs_vectors: pd.Series) -> pd.Series:
        systems = _stack_matrices(matrices)
        is_solvable = np.linalg.eigvalsh(systems)[:, 0] >= min_eigenvalue
        solutions = iter(
            np.linalg.solve(
                systems[is_solvable],
                np.stack(rhs_vectors).astype(float)[is_solvable, :, None],
            )
        )
        return pd.Series(
            [next(solutions).ravel() if solvable else None for solvable in is_solvable],
            dtype=object,
        )

    # Mark the UDF nondeterministic, or Spark evaluates it twice: for a filter on the solution and for the projection.
    return solve.asNondeterministic()(matrix, rhs)


def _stack_matrices(matrices: pd.Series) -> np.ndarray:
    """Stack the matrices into one 3-D array. The undefined covariance of a single row is treated as zero."""
    flat = np.nan_to_num(np.stack(matrices).astype(float))
    size = math.isqrt(flat.shape[1])
    return flat.reshape(-1, size, size)
