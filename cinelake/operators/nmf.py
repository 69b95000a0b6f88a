"""Non-negative factorization of a tall sparse matrix by projected least squares (Berry et al. 2007).

The matrix is a DataFrame with one row per matrix row, holding its column `indices` and their `values`.
Matrix rows are never shuffled. Only the basis, of size width times rank, is sent over the network.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cinelake.operators import tiles
from cinelake.schemas import DOUBLE, LONG, make_struct

# Lower bound on basis entries, so a component cannot get stuck at zero.
_EPSILON = 1e-12


def fit_basis(
    matrix: DataFrame, width: int, rank: int, iterations: int, seed: int = 0
) -> np.ndarray:
    """Fit a `width` by `rank` basis of unit-norm columns whose non-negative combinations approximate the rows."""
    basis = np.random.default_rng(seed).random((width, rank))
    for _ in range(iterations):
        basis = _update_basis(matrix, basis)
    return basis


def with_loadings(matrix: DataFrame, basis: np.ndarray) -> DataFrame:
    """Replace each row's `indices` and `values` with its `loadings`, one per basis column."""
    projection = _projection(basis)
    schema = StructType(
        [
            *matrix.drop("indices", "values").schema,
            *make_struct(loadings=ArrayType(DOUBLE)),
        ]
    )
    return matrix.mapInArrow(
        lambda batches: (tiles.with_loadings(batch, projection) for batch in batches),
        schema,
    )


def _update_basis(matrix: DataFrame, basis: np.ndarray) -> np.ndarray:
    width, rank = basis.shape
    projection = _projection(basis)
    sums = (
        matrix.select("indices", "values")
        .mapInArrow(
            lambda batches: tiles.loading_sums(batches, projection),
            make_struct(row=LONG, sums=ArrayType(DOUBLE)),
        )
        .groupBy("row")
        .agg(*(F.sum(F.col("sums")[i]) for i in range(rank)))
        .toArrow()
    )
    totals = np.zeros((width + rank, rank))
    totals[sums["row"].to_numpy()] = np.column_stack(sums.columns[1:])
    products, gram = np.split(totals, [width])
    basis = np.maximum(products @ np.linalg.pinv(gram), _EPSILON)
    return basis / np.linalg.norm(basis, axis=0)


def _projection(basis: np.ndarray) -> np.ndarray:
    return basis @ np.linalg.pinv(basis.T @ basis)
