"""Estimate the market factor, the dominant common component of all symbols' daily returns.

The loadings are the leading right singular vector of the date-by-symbol matrix ``A``. The number of
symbols is unbounded but the number of dates is not, so the solver works in the date dimension:
block Lanczos finds the leading eigenvector of ``A @ A.T``. Each of its few iterations is one pass
over the symbols on the executors, and only vectors with one entry per date reach the driver.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    unix_date,
)

from candlewick.functions.kernels import gram_products
from candlewick.functions.numbers import clamp
from candlewick.operators.bars import with_price_ratio
from candlewick.scratch import checkpoint

# Returns are clipped to this magnitude, so that a single bad price cannot dominate the factor.
RETURN_LIMIT = 0.1

_BLOCK_SIZE = 8
_RESIDUAL_TOLERANCE = 5e-5


def market_factor(bars: DataFrame) -> DataFrame:
    """Compute each symbol's ``loading``. The loadings have unit norm and a non-negative sum."""
    daily_return = struct(
        unix_date("date").alias("day"),
        clamp(col("ratio") - 1, -RETURN_LIMIT, RETURN_LIMIT).alias("value"),
    )
    returns = with_price_ratio(bars).filter(col("ratio").isNotNull())
    series = checkpoint(
        returns.groupBy("symbol").agg(collect_list(daily_return).alias("moves"))
    )
    entries = series.select("symbol", inline("moves"))

    daily_totals = (
        entries.groupBy("day")
        .agg(F.sum("value").alias("total"))
        .toArrow()
        .sort_by("day")
    )
    calendar = daily_totals["day"].to_numpy()
    totals = daily_totals["total"].to_numpy()
    eigenvalue, factor = _leading_eigenpair(
        partial(_multiply_gram_matrix, series, calendar), totals
    )
    if eigenvalue <= 0:
        uniform_loading = lit(1 / math.sqrt(max(series.count(), 1))).alias("loading")
        return series.select(
            "symbol", F.size("moves").cast("long").alias("days"), uniform_loading
        )

    scale = math.copysign(1 / math.sqrt(eigenvalue), factor @ totals)
    weights = bars.sparkSession.createDataFrame(
        pa.table({"day": calendar, "w": factor * scale})
    )
    loading = F.sum(col("value") * col("w")).alias("loading")
    weighted_entries = entries.join(broadcast(weights), "day")
    return weighted_entries.groupBy("symbol").agg(count("*").alias("days"), loading)


def _multiply_gram_matrix(
    series: DataFrame, calendar: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute ``A @ A.T @ vectors`` by summing the partial products of all partitions."""
    vector_columns = [f"v{i}" for i in range(vectors.shape[1])]
    schema = ", ".join(["day int", *[f"{name} double" for name in vector_columns]])
    sums = (
        series.select(
            col("moves.day").alias("days"), col("moves.value").alias("returns")
        )
        .mapInArrow(lambda batches: gram_products(batches, calendar, vectors), schema)
        .groupBy("day")
        .agg(*[F.sum(name).alias(name) for name in vector_columns])
    )
    table = sums.toArrow().sort_by("day")
    return np.column_stack([table[name].to_numpy() for name in vector_columns])


def _leading_eigenpair(
    matmul: Callable[[np.ndarray], np.ndarray], initial_guess: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue and its unit eigenvector for a positive semi-definite operator."""
    size = len(initial_guess)
    eigenvalue, eigenvector = 0.0, initial_guess
    basis = products = np.empty((size, 0))
    block = np.column_stack(
        [initial_guess, np.random.default_rng(0).normal(size=(size, _BLOCK_SIZE - 1))]
    )
    while basis.shape[1] < size:
        new_basis = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        block = matmul(new_basis)
        basis = np.hstack([basis, new_basis])
        products = np.hstack([products, block])
        ritz_values, coefficients = np.linalg.eigh(basis.T @ products)
        eigenvalue = float(ritz_values[-1])
        eigenvector = basis @ coefficients[:, -1]
        converged = (
            np.linalg.norm(products @ coefficients[:, -1] - eigenvalue * eigenvector)
            <= _RESIDUAL_TOLERANCE * eigenvalue
        )
        # The initial guess may be a non-leading eigenvector, so iterate on the random starting
        # vectors before accepting convergence.
        if converged and basis.shape[1] > 2 * _BLOCK_SIZE:
            break
    return eigenvalue, eigenvector
