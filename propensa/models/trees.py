"""Symmetric decision trees over binned features, as the NumPy steps that run inside tasks.

All nodes on one level of a symmetric tree ask the same question, "does this feature's bin lie in
this range?", so a row's leaf is one bit per level and many trees are a few small arrays.
Bins are laid out as (feature, row). Gradients and Hessians travel as one complex number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Derivatives are multiples of one over this. Their sums over up to 2 ** 33 rows are then exact, so
# no tree depends on the order of the rows or on how they are partitioned.
_RESOLUTION = 2.0**20
# Where both derivatives share an integer, the Hessian takes so many of its low bits.
_HESSIAN_BITS = 31
_MAX_HESSIAN = 2**_HESSIAN_BITS / _RESOLUTION
_MAX_GRADIENT = 2 ** (63 - _HESSIAN_BITS) / _RESOLUTION
_CELLS_PER_BATCH = 2**14


class Trees(NamedTuple):
    """``splits[tree, level]`` is (feature, first bin, end bin); ``values[tree, leaf]``.

    The end bin is not in the range, so a split of all zeros separates nothing.
    """

    splits: np.ndarray
    values: np.ndarray


class Split(NamedTuple):
    """A question, how well its answers fit, and the summed derivatives of the nodes it makes."""

    gain: float
    feature: int
    low: int
    end: int
    sums: np.ndarray


def derivatives(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The gradient (real part) and Hessian (imaginary part) of each row's logistic loss."""
    p = 0.5 + 0.5 * np.tanh(log_odds * 0.5)
    parts = np.empty((len(labels), 2))
    np.subtract(p, labels, out=parts[:, 0])
    np.multiply(p, 1 - p, out=parts[:, 1])
    parts *= _RESOLUTION
    np.rint(parts, out=parts)
    parts *= 1 / _RESOLUTION
    return parts.view(complex).ravel()


def pack_derivatives(slopes: np.ndarray) -> np.ndarray:
    """Each row's two derivatives as one integer, which is faster to add up.

    They stay complex if the sum of any of these rows could overflow.
    """
    # The larger of what the positive and the negative gradients come to.
    one_sided = (np.abs(slopes.real).sum() + abs((total := slopes.sum()).real)) / 2
    if one_sided >= _MAX_GRADIENT or total.imag >= _MAX_HESSIAN:
        return slopes
    units = (slopes.view(float) * _RESOLUTION).astype(np.int64)
    return (units[::2] << _HESSIAN_BITS) + units[1::2]


def count_packing_chunks(slopes: np.ndarray) -> int:
    """Into how many equal parts to cut these rows, so that each can most likely be narrowed."""
    # A row's Hessian is at most a quarter. Heavier ones stand for many rows and are not worth it.
    return int(min(slopes.imag.sum(), len(slopes) / 4) / (0.9 * _MAX_HESSIAN)) + 1


def unpack_derivatives(sums: np.ndarray) -> np.ndarray:
    """Sums of :func:`narrowed` derivatives as complex numbers again."""
    if np.iscomplexobj(sums):
        return sums
    wide = np.empty(len(sums), complex)
    wide.real, wide.imag = sums >> _HESSIAN_BITS, sums & (2**_HESSIAN_BITS - 1)
    return (wide.view(float) * (1 / _RESOLUTION)).view(complex)


class Histograms:
    """Sums of derivatives as (node, cell). The cells are the bins of some features, end to end.

    A cell stands for a question and sums the rows that answer yes: those up to its bin for a
    numeric feature, and those in its bin for a nominal one. Histograms of disjoint rows add up.
    """

    def __init__(
        self, features: np.ndarray, sizes: np.ndarray, nominal: np.ndarray
    ) -> None:
        self.features = features
        self.offsets = np.append(0, sizes[features].cumsum())
        self.owners = np.repeat(features, sizes[features])
        self._nominal, self._nominal_cells = nominal, np.flatnonzero(
            nominal[self.owners]
        )

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """The cells of each row's own bins, as (row, feature)."""
        return np.add(
            bins[self.features].T, self.offsets[:-1].astype(np.int32), order="C"
        )

    def add_up(
        self, cells: np.ndarray, nodes: np.ndarray, slopes: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Fill ``sums`` with the histogram of rows that lie in these ``nodes``."""
        sums.fill(0)
        self.scatter(cells, nodes, slopes, sums)
        return self.accumulate(sums)

    def scatter(
        self, cells: np.ndarray, nodes: np.ndarray, slopes: np.ndarray, sums: np.ndarray
    ) -> None:
        """Add each row to the cells of its own bins only, which leaves many cells empty."""
        for some in _steps(len(cells), len(self.features)):
            places = cells[some] + nodes[some, None].astype(np.intp) * len(self.owners)
            np.add.at(
                sums.ravel(), places.ravel(), slopes[some].repeat(len(self.features))
            )

    def accumulate(self, sums: np.ndarray) -> np.ndarray:
        """Turn scattered sums, in place, into those of the rows that answer each cell with yes."""
        by_category = sums[:, self._nominal_cells]
        # Each feature's bins add up to the whole node, so this starts the running sum afresh.
        sums[:, self.offsets[1:-1]] -= sums[:, : self.offsets[1]].sum(
            axis=1, keepdims=True
        )
        np.cumsum(sums, axis=1, out=sums)
        sums[:, self._nominal_cells] = by_category
        return sums

    def best_split(self, sums: np.ndarray, l2: float, offered: np.ndarray) -> Split:
        """The first of the best questions about the ``offered`` features."""
        first = sums[:, : self.offsets[1]]
        whole = first.sum(axis=1) if self._nominal[self.features[0]] else first[:, -1]
        totals = whole.astype(np.complex64)[:, None]
        gains = np.float32(0)
        for some in _steps(len(sums), len(self.owners)):
            slope = sums[some].real.astype(np.float32)
            curve = sums[some].imag.astype(np.float32)
            fits = _newton_gain(
                totals[some].real - slope, totals[some].imag - curve, l2
            )
            fits += _newton_gain(slope, curve, l2)
            fits[0] += gains
            gains = fits.sum(axis=0)

        cell = np.where(offered[self.owners], gains, -1).argmax()
        feature = self.owners[cell]
        last = cell - np.searchsorted(self.owners, feature)
        children = np.concatenate([whole - sums[:, cell], sums[:, cell]])
        return Split(
            gains[cell], feature, last * self._nominal[feature], last + 1, children
        )


def _steps(rows: int, width: int) -> Iterator[slice]:
    """Slices of a matrix that stay within the cache."""
    step = _CELLS_PER_BATCH // width + 1
    return (slice(start, start + step) for start in range(0, rows, step))


def _newton_gain(slope: np.ndarray, curve: np.ndarray, l2: float) -> np.ndarray:
    """Twice the loss that a Newton step saves. Both arguments are used up."""
    slope *= slope
    curve += l2
    return np.divide(slope, curve, out=slope)


def find_leaves(bins: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """The leaf of every row in every tree, as (tree, row). The root gives the lowest bit."""
    leaves = np.zeros((len(splits), bins.shape[1]), np.uint8)
    for level in splits.swapaxes(0, 1)[::-1]:
        values = bins[level[:, 0]]
        bounds = level[:, 1:].astype(bins.dtype)
        leaves = (
            leaves + leaves + ((bounds[:, :1] <= values) & (values < bounds[:, 1:]))
        )
    return leaves


def leaves_by_tree(bins: np.ndarray, splits: np.ndarray) -> Iterator[np.ndarray]:
    """:func:`find_leaves` tree by tree. They are found a few at a time to stay within the cache."""
    for first in range(0, len(splits), 32):
        yield from find_leaves(bins, splits[first : first + 32])


def predict(bins: np.ndarray, trees: Trees, start: float | np.ndarray) -> np.ndarray:
    """Per row, ``start`` plus the value of its leaf in each tree."""
    total = np.zeros(bins.shape[1]) + start
    for leaves, values in zip(leaves_by_tree(bins, trees.splits), trees.values):
        total += values.take(leaves)
    return total
