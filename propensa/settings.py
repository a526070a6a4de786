"""Run configuration, with production values as defaults."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, is_dataclass, replace
from datetime import date, timedelta
from typing import Any, Literal

# Settings that affect feature definitions. Later runs must use the same values as the first run.
FEATURE_SETTINGS = ("event_types", "windows", "window_anchor")


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for a boosted-tree model.

    ``l2`` regularises leaves with few rows. Each tree considers all features unless
    ``feature_share`` is below 1, in which case ``seed`` controls feature subsampling.
    """

    trees: int
    depth: int
    rate: float
    seed: int = 1
    l2: float = 20.0
    feature_share: float = 1.0

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.depth <= 8:
            raise ValueError(
                f"need at least one tree and a depth from 1 to 8, got {self}"
            )
        if not (0 < self.rate <= 1 and 0 < self.feature_share <= 1 and self.l2 > 0):
            raise ValueError(
                f"rate and feature_share lie in (0, 1], l2 above 0, got {self}"
            )


@dataclass(frozen=True)
class SequenceTrainingConfig:
    """Sequence model hyperparameters: training rounds, optimiser steps per round, summary size."""

    rounds: int = 5
    steps: int = 8
    summary_size: int = 32
    seed: int = 1


@dataclass(frozen=True)
class Settings:
    """Cutoff, split, feature and model settings for a run."""

    cutoffs: tuple[date, ...] = (
        date(2022, 10, 31),
        date(2022, 11, 30),
        date(2022, 12, 31),
    )
    # Whether to train on test clients at the last cutoff. Earlier cutoffs always include them.
    test_teaches_last: bool = False
    # First hex digits of the client IDs held out from base model training. Each digit is one fold.
    holdout: tuple[str, ...] = ("0", "1", "2", "3")

    # Transaction types for which per-type amount statistics are computed.
    event_types: tuple[int, ...] = (16, 25, 37, 38, 40, 41, 51, 52, 54, 56)
    # Feature suffix and maximum event age in whole days for each trailing window.
    windows: tuple[tuple[str, int], ...] = (("l1m", 30), ("l3m", 90))
    window_anchor: Literal["newest", "cutoff"] = "newest"
    top_cells: int = 30
    # Target encoding prior, used for unseen cells.
    cell_prior: float = 0.5

    top_codes: int = 64
    monthly_cell: Literal["first", "modal"] = "first"
    quantiles: int = 128
    sequence_length: int = 4096
    # Default embedding dimension for codes, with smaller overrides for low-cardinality fields.
    vector_width: int = 8
    narrow_fields: tuple[tuple[str, int], ...] = (
        ("currency", 3),
        ("weekday", 3),
        ("hour", 4),
        ("dt", 3),
    )

    # Maximum bins per numeric feature in the tree models, including the missing-value bin.
    bins: int = 64
    dialog_model: BoostingConfig = BoostingConfig(trees=500, depth=2, rate=0.1)
    sequence_model: SequenceTrainingConfig = SequenceTrainingConfig()
    # One shallow model per product, in product order.
    shallow_models: tuple[BoostingConfig, ...] = (
        BoostingConfig(trees=400, depth=2, rate=0.03),
        BoostingConfig(trees=500, depth=2, rate=0.02),
        BoostingConfig(trees=700, depth=2, rate=0.03),
        BoostingConfig(trees=400, depth=2, rate=0.03),
    )
    deep_model: BoostingConfig = BoostingConfig(trees=1000, depth=6, rate=0.03)

    def __post_init__(self) -> None:
        if not self.cutoffs or list(self.cutoffs) != sorted(set(self.cutoffs)):
            raise ValueError(
                f"cutoffs must be given in ascending order, got {self.cutoffs}"
            )
        if any((cutoff + timedelta(days=1)).day != 1 for cutoff in self.cutoffs):
            raise ValueError(
                f"every cutoff must be the last day of a month, got {self.cutoffs}"
            )
        if not self.holdout or not set(self.holdout) <= set("0123456789abcdef"):
            raise ValueError(
                f"holdout must list lower-case hex digits, got {self.holdout}"
            )
        if not (3 <= self.bins <= 127 and self.top_cells <= 125):
            raise ValueError(
                "a tree's feature has 3 to 127 bins, and so at most 125 top cells"
            )
        if not all(
            1 <= n <= 64
            for n in [self.vector_width, *dict(self.narrow_fields).values()]
        ):
            raise ValueError("a code's vector has 1 to 64 numbers")
        if self.window_anchor not in ("newest", "cutoff"):
            raise ValueError(
                f"window_anchor is 'newest' or 'cutoff', got {self.window_anchor!r}"
            )
        if self.monthly_cell not in ("first", "modal"):
            raise ValueError(
                f"monthly_cell is 'first' or 'modal', got {self.monthly_cell!r}"
            )

    @property
    def last_cutoff(self) -> date:
        return self.cutoffs[-1]

    @property
    def folds(self) -> list[int]:
        return sorted({int(digit, 16) for digit in self.holdout})

    def vector_widths(self, fields: Iterable[str]) -> dict[str, int]:
        return {
            field: dict(self.narrow_fields).get(field, self.vector_width)
            for field in fields
        }

    def to_toml(self, names: Sequence[str]) -> str:
        """Serialise the named settings to TOML. Values must be numbers, strings or lists of them."""
        return "".join(
            f"{name} = {json.dumps(getattr(self, name))}\n" for name in names
        )

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse settings from a TOML document, using defaults for missing keys."""
        return _override(cls(), tomllib.loads(text))


def _override(default: Any, override: Any) -> Any:
    if is_dataclass(default):
        unknown_keys = sorted(set(override) - set(vars(default)))
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        changes = {
            key: _override(getattr(default, key), value)
            for key, value in override.items()
        }
        return replace(default, **changes)
    if not isinstance(override, list):
        return override
    if default and is_dataclass(default[0]):
        return tuple(_override(*pair) for pair in zip(default, override, strict=True))
    return tuple(_override(None, item) for item in override)


DEFAULTS = Settings()
