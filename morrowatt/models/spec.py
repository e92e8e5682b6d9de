"""Model specification: hyperparameters, features and target."""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass

from morrowatt.features.table import FEATURES
from morrowatt.features.training import RECENCY_HALF_LIFE_YEARS

SIGNATURE_DIGITS = 6


@dataclass(frozen=True)
class ModelSpec:
    """Hyperparameters and training inputs for gradient-boosted regression trees with squared error loss.

    Tree size is limited by depth. Given the minimum leaf size, a depth of six yields about 40 to 64 leaves.

    The default number of rounds is where the holdout error on the sample data stops improving; use the
    ``boosting_early_stop`` query to find that point for other data.
    """

    rounds: int = 200
    rate: float = 0.05
    depth: int = 6
    min_leaf_rows: int = 40
    bins: int = 64
    seed: int = 0
    features: tuple[str, ...] = FEATURES
    relative_target: bool = True
    recency_half_life_years: float | None = RECENCY_HALF_LIFE_YEARS

    def to_json(self) -> str:
        """Serialize the spec to canonical JSON."""
        return json.dumps(asdict(self), sort_keys=True)

    @property
    def signature(self) -> str:
        """A short hash of the spec. Any change to the spec changes it and makes saved models stale."""
        return hashlib.sha256(self.to_json().encode()).hexdigest()[:SIGNATURE_DIGITS]
