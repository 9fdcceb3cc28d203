"""Pairwise moments of many time series, computed with tiled matrix multiplication.

A self-join on time would produce one row per pair and timestamp. Instead, series are hashed into
groups and time is split into ranges (slabs). Each task loads one slab of two groups as dense
matrices and computes the moments of all their pairs with a few matrix products. The slabs are
then merged in matrix form, so per-pair rows are never shuffled or sorted.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

SERIES_PER_GROUP = 256
INSTANTS_PER_SLAB = 4096

# One-pass sums suffer catastrophic cancellation below this ratio of centred to raw sum of squares.
_CANCELLATION = 1e-4

_SUMS = ("squares_a", "squares_b", "products")
_TILE_SCHEMA = (
    "left_group int, right_group int, a array<string>, b array<string>, moments binary"
)
_PAIR_SCHEMA = "a string, b string, shared bigint, " + ", ".join(
    f"{name} double" for name in _SUMS
)


class _Tile(NamedTuple):
    """The overlap count, both means and the ``_SUMS`` for each pair of series in ``a`` x ``b``."""

    a: np.ndarray
    b: np.ndarray
    moments: np.ndarray


def _centre_columns(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return column means and centred values. NaNs and constant columns become exactly 0."""
    mins = np.nanmin(values, axis=0)
    means = mins + np.nanmean(values - mins, axis=0)
    return means, np.nan_to_num(values - means)


def _compute_two_pass_moments(x: np.ndarray, ys: np.ndarray) -> list[np.ndarray]:
    """Compute two-pass moments of ``x`` with each column of ``ys`` over their shared timestamps."""
    is_missing = np.isnan(x[:, None] + ys)
    mean_x, dx = _centre_columns(np.where(is_missing, np.nan, x[:, None]))
    mean_y, dy = _centre_columns(np.where(is_missing, np.nan, ys))
    return [mean_x, mean_y, (dx * dx).sum(0), (dy * dy).sum(0), (dx * dy).sum(0)]


def _compute_tile_moments(xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Compute the ``_Tile`` moments for every pair of columns from ``xs`` and ``ys``."""
    has_x = (~np.isnan(xs)).astype(float)
    has_y = (~np.isnan(ys)).astype(float)
    (mean_x, dx), (mean_y, dy) = _centre_columns(xs), _centre_columns(ys)
    overlap = has_x.T @ has_y
    count = np.maximum(overlap, 1)
    sum_x, sum_y = dx.T @ has_y, has_x.T @ dy
    raw_sq_x = (dx * dx).T @ has_y
    raw_sq_y = has_x.T @ (dy * dy)
    sum_sq_x = raw_sq_x - sum_x**2 / count
    sum_sq_y = raw_sq_y - sum_y**2 / count
    moments = np.stack(
        [
            mean_x[:, None] + sum_x / count,
            mean_y + sum_y / count,
            sum_sq_x,
            sum_sq_y,
            dx.T @ dy - sum_x * sum_y / count,
        ]
    )
    unstable = (sum_sq_x <= _CANCELLATION * raw_sq_x) | (
        sum_sq_y <= _CANCELLATION * raw_sq_y
    )
    unstable &= overlap > 0
    for i in np.flatnonzero(unstable.any(axis=1)):
        moments[:, i, unstable[i]] = _compute_two_pass_moments(
            xs[:, i], ys[:, unstable[i]]
        )
    return np.concatenate([[overlap], moments])


def _build_tiles(key: tuple, slab: pd.DataFrame) -> pd.DataFrame:
    groups, tiles = key[:2], []
    # Off-grid timestamps can make a slab larger than expected, so chunk it to bound matrix size.
    for _, chunk in slab.groupby(
        pd.factorize(slab["at"], sort=True)[0] // INSTANTS_PER_SLAB
    ):
        wide = chunk.pivot(index="at", columns="name", values="value")
        left, right = (
            wide[chunk["name"][chunk["own_group"] == gid].unique()] for gid in groups
        )
        if not left.empty and not right.empty:
            moments = _compute_tile_moments(left.to_numpy(), right.to_numpy())
            tiles.append((*groups, list(left), list(right), moments.tobytes()))
    return pd.DataFrame(tiles)


def _read_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tile]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        a = np.array(row["a"], object)
        b = np.array(row["b"], object)
        yield _Tile(a, b, np.frombuffer(row["moments"]).reshape(-1, len(a), len(b)))


def _pooled(left: _Tile, right: _Tile) -> _Tile:
    """Merge two tiles using the numerically stable update of Chan, Golub and LeVeque (1979)."""
    a = np.union1d(left.a, right.a)
    b = np.union1d(left.b, right.b)
    first, second = np.zeros((2, len(left.moments), len(a), len(b)))
    for aligned, tile in ((first, left), (second, right)):
        aligned[:, a.searchsorted(tile.a)[:, None], b.searchsorted(tile.b)] = (
            tile.moments
        )
    overlap = first[0] + second[0]
    weight = second[0] / np.maximum(overlap, 1)
    delta = second[1:3] - first[1:3]
    means = np.where(first[0] > 0, first[1:3] + weight * delta, second[1:3])
    correction = first[0] * weight * delta[[0, 1, 0]] * delta[[0, 1, 1]]
    return _Tile(
        a, b, np.concatenate([[overlap], means, first[3:] + second[3:] + correction])
    )


def _emit_pair_rows(
    groups: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per series pair from two groups that shares a timestamp, with ``a`` < ``b``."""
    a, b, moments = reduce(_pooled, _read_tiles(batches))
    rows, columns = np.nonzero(
        np.triu(moments[0], 1) if groups[0] == groups[1] else moments[0]
    )
    a = a[rows]
    b = b[columns]
    moments = moments[:, rows, columns]
    yield pa.record_batch(
        {
            "a": pa.array(np.minimum(a, b), pa.string()),
            "b": pa.array(np.maximum(a, b), pa.string()),
            "shared": moments[0].astype(np.int64),
            **dict(zip(_SUMS, np.where(a < b, moments[3:], moments[[4, 3, 5]]))),
        }
    )


def compute_pairwise_moments(
    points: DataFrame, time_step: int, num_groups: int
) -> DataFrame:
    """Compute moments for each series pair ``a`` < ``b`` over timestamps where both have a value.

    ``points`` has a series ``name``, an integer timestamp ``at`` (usually ``time_step`` apart)
    and a ``value``. Returns the number of ``shared`` timestamps and the centred sums
    ``squares_a``, ``squares_b`` and ``products``. A sum of squares is exactly 0 for constant
    values. Choose ``num_groups`` so that each group has about ``SERIES_PER_GROUP`` series.
    """
    return (
        points.selectExpr(
            "*",
            f"int(pmod(xxhash64(name), {num_groups})) AS own_group",
            f"explode(sequence(0, {num_groups - 1})) AS other_group",
        )
        .selectExpr(
            "name",
            "at",
            "value",
            "own_group",
            "least(own_group, other_group) AS left_group",
            "greatest(own_group, other_group) AS right_group",
            f"at div {time_step * INSTANTS_PER_SLAB} AS slab",
        )
        .groupBy("left_group", "right_group", "slab")
        .applyInPandas(_build_tiles, _TILE_SCHEMA)
        .groupBy("left_group", "right_group")
        .applyInArrow(_emit_pair_rows, _PAIR_SCHEMA)
    )
