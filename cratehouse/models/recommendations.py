"""Product recommendations by collaborative filtering on customer purchases."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.operators.members import is_known
from cratehouse.periods import SALES_YEARS, Years
from cratehouse.scratch import materialize
from cratehouse.warehouse.star import Star

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRAINING_YEARS = Years(SALES_YEARS.first, SALES_YEARS.last - 1)

_POWER_ITERATIONS = 4
_CELLS_PER_BATCH = 2_000_000

# Loadings are fixed-point values with this scale, so their sums are exact regardless of row order.
_FIXED_POINT_SCALE = 2**16


def recommend_products(
    star: Star,
    years: Years = TRAINING_YEARS,
    k: int = 5,
    shrinkage: float = 2.0,
    rank: int = 32,
) -> DataFrame:
    """Recommend the top ``k`` unpurchased products for each customer active in ``years``.

    The model predicts each product from the customer's other products by ridge regression (Steck, WWW 2019),
    using the top ``rank`` eigenvectors of the product co-occurrence matrix. These are estimated in a few passes over
    the customers without building the matrix, so the model stores ``rank`` values per product sold (256 MB for a
    million products by default). ``shrinkage`` is the L2 penalty as a multiple of the mean buyers per product.
    """
    purchases = (
        star.during(years)
        .where("quantity > 0")
        .totals(["customer_key", "product_key"], ["line_count"])
    )
    known = purchases.where(is_known("customer_key") & is_known("product_key"))
    customers = materialize(
        known.groupBy("customer_key").agg(
            F.collect_list("product_key").alias("bought")
        ),
        "bought",
    )
    model = customers.sparkSession.sparkContext.broadcast(
        _fit(customers, shrinkage, rank)
    )

    def recommend_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, loadings, scales = model.value
        for chunk, purchased in _iter_purchase_matrices(batches, products):
            scores = np.where(
                purchased, -np.inf, purchased @ loadings @ loadings.T * scales
            )
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            rows, positions = np.nonzero(
                np.isfinite(np.take_along_axis(scores, top_k, axis=1))
            )
            yield pa.record_batch(
                {
                    "customer_key": chunk["customer_key"].take(rows),
                    "position": (positions + 1).astype(np.int32),
                    "product_key": products[top_k[rows, positions]],
                    "score": scores[rows, top_k[rows, positions]],
                }
            )

    return customers.mapInArrow(
        recommend_top_k,
        "customer_key bigint, position int, product_key bigint, score double",
    )


def run_recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per customer. The final year is held out for evaluation."""
    return recommend_products(Star.open(spark, data_dir))


def _iter_purchase_matrices(
    batches: Iterator[pa.RecordBatch], products: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of customers, each with its binary customer-by-product purchase matrix."""
    for batch in batches:
        for chunk in pa.table(batch).to_batches(_CELLS_PER_BATCH // len(products) + 1):
            purchased = np.zeros((chunk.num_rows, len(products)))
            row_indices = np.repeat(
                np.arange(chunk.num_rows), chunk["bought"].value_lengths().to_numpy()
            )
            purchased[
                row_indices,
                np.searchsorted(products, chunk["bought"].flatten().to_numpy()),
            ] = 1
            yield chunk, purchased


def _fit(
    customers: DataFrame, shrinkage: float, rank: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the model and return the product keys in ascending order, their loadings and their score multipliers."""
    counts = (
        customers.select(F.explode("bought").alias("product"))
        .groupBy("product")
        .count()
    )
    products, buyer_counts = (
        column.to_numpy() for column in counts.toArrow().sort_by("product").columns
    )
    if not len(products):
        return products, np.zeros((0, 0)), np.zeros(0)

    # Subspace iteration (Halko, Martinsson and Tropp, 2011), with a fixed seed for reproducibility.
    sketch = np.random.default_rng(0).normal(size=(len(products), rank))
    for _ in range(_POWER_ITERATIONS):
        basis = np.rint(_orthonormalize(sketch) * _FIXED_POINT_SCALE)
        sketch = _multiply_cooccurrence_matrix(customers, products, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch / _FIXED_POINT_SCALE**2)
    eigenvalues = np.maximum(eigenvalues, 0)
    loadings = np.rint(
        basis
        @ eigenvectors
        * np.sqrt(eigenvalues / (eigenvalues + shrinkage * buyer_counts.mean()))
    )
    return (
        products,
        loadings,
        1 / np.maximum(_FIXED_POINT_SCALE**2 - (loadings**2).sum(axis=1), 1),
    )


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    # Use an eigendecomposition because OpenBLAS's other factorisations can hang after a fork.
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    is_nonzero = eigenvalues > 1e-12 * eigenvalues.max()
    return matrix @ eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])


def _multiply_cooccurrence_matrix(
    customers: DataFrame, products: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the co-occurrence matrix (shared buyers per product pair) by ``basis``."""
    broadcast_basis = customers.sparkSession.sparkContext.broadcast(basis)
    names = [f"taste_{index}" for index in range(basis.shape[1])]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(broadcast_basis.value.shape, np.int64)
        for _, purchased in _iter_purchase_matrices(batches, products):
            partial_sum += (purchased.T @ (purchased @ broadcast_basis.value)).astype(
                np.int64
            )
        yield pa.record_batch([products, *partial_sum.T], names=["product", *names])

    partials = customers.select("bought").mapInArrow(
        multiply, ", ".join(f"{name} bigint" for name in ["product", *names])
    )
    totals = partials.groupBy("product").sum(*names).toArrow().sort_by("product")
    broadcast_basis.destroy()
    return np.column_stack(totals.columns[1:]).astype(float)
