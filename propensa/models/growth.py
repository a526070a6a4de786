"""Training state of a boosted model: its completed trees and the tree in progress."""

from __future__ import annotations

import math

import numpy as np

from propensa.models.trees import Split, Trees
from propensa.settings import BoostingConfig

UNLABELLED = -1

# A Newton step clipped to this size in log-odds cannot increase the logistic loss.
_MAX_DELTA_STEP = 1.5


class GrowingModel:
    """A model being trained on ``features``, with ``tree`` complete trees and ``level`` levels of the next.

    ``lighter_side`` is 1 if the rows matching the current tree's latest split have a smaller hessian
    sum than the remaining rows, and 0 otherwise.
    """

    def __init__(
        self,
        config: BoostingConfig,
        feature_mask: np.ndarray,
        num_labelled: int,
        num_positive: int,
    ) -> None:
        self.shape = config
        self.features = np.flatnonzero(feature_mask)
        self.labelled = num_labelled
        self.base = math.log((num_positive + 0.5) / (num_labelled - num_positive + 0.5))
        self.tree = self.level = self.lighter_side = 0
        self.splits = np.zeros((config.trees, config.depth, 3), np.int32)
        self.values = np.zeros((config.trees, 2**config.depth), np.float32)
        self.offered = feature_mask.copy()
        self._random = np.random.default_rng(config.seed)
        self._offer_features()

    @property
    def finished(self) -> bool:
        return self.tree == self.shape.trees

    @property
    def levels_left(self) -> int:
        return self.shape.depth - self.level

    def trees_from(self, start: int) -> Trees:
        return Trees(self.splits[start : self.tree], self.values[start : self.tree])

    def add(self, split: Split) -> None:
        """Add a level. After the last one, set the leaves to a Newton step scaled by the learning rate."""
        self.splits[self.tree, self.level] = split.feature, split.low, split.end
        self.level += 1
        if self.levels_left:
            outside_hessian, inside_hessian = split.sums.imag.reshape(2, -1).sum(axis=1)
            self.lighter_side = int(inside_hessian < outside_hessian)
        else:
            newton_step = -split.sums.real / (split.sums.imag + self.shape.l2)
            self.values[self.tree] = self.shape.rate * newton_step.clip(
                -_MAX_DELTA_STEP, _MAX_DELTA_STEP
            )
            self.tree, self.level, self.lighter_side = self.tree + 1, 0, 0
            self._offer_features()

    def _offer_features(self) -> None:
        sample_size = math.ceil(self.shape.feature_share * len(self.features))
        self.offered[self.features] = (
            self._random.permutation(len(self.features)) < sample_size
        )
