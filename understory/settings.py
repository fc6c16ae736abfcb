"""Validated settings for canopies and training."""

from __future__ import annotations

import math
from dataclasses import dataclass

DEFAULT_ITERATIONS = 10
QUICK_ITERATIONS = 4
DEFAULT_EPSILON = 1e-4
DEFAULT_SEED = 42


@dataclass(frozen=True)
class Radii:
    """The loose (``t1``) and tight (``t2``) distance thresholds for canopy clustering.

    Points within ``t1`` of a leader belong to its canopy. Points closer than ``t2`` cannot become
    the leader of another canopy.
    """

    t1: float
    t2: float

    def __post_init__(self) -> None:
        if not math.inf > self.t1 > self.t2 >= 0:
            raise ValueError(
                f"radii must be finite with t1 > t2 >= 0, got {self.t1}, {self.t2}"
            )


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for a canopy k-means run. Setting both radii to zero disables canopies.

    Canopies are built independently on ``num_shards`` shards of the points and then merged. The
    shard count affects the model, so it is never derived from data size or partitioning. A single
    shard still uses all cores.
    """

    k: int = 2
    max_iterations: int = DEFAULT_ITERATIONS
    epsilon: float = DEFAULT_EPSILON
    seed: int = DEFAULT_SEED
    t1: float = 0.0
    t2: float = 0.0
    num_shards: int = 1

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"k must be at least 1, got {self.k}")
        if self.num_shards < 1:
            raise ValueError(f"num_shards must be at least 1, got {self.num_shards}")
        if self.max_iterations < 0:
            raise ValueError(
                f"max_iterations must not be negative, got {self.max_iterations}"
            )
        if not 0 <= self.epsilon < math.inf:
            raise ValueError(
                f"epsilon must be finite and not negative, got {self.epsilon}"
            )
        if (self.t1, self.t2) != (0, 0):
            Radii(self.t1, self.t2)

    @classmethod
    def quick(
        cls, k: int, t1: float, t2: float, num_shards: int = 1
    ) -> TrainingSettings:
        """Create settings for a short run from ``k`` and the radii. Requires ``t1 > t2``."""
        radii = Radii(t1, t2)
        return cls(k, QUICK_ITERATIONS, t1=radii.t1, t2=radii.t2, num_shards=num_shards)

    @property
    def radii(self) -> Radii | None:
        """The canopy radii, or None if canopies cannot affect the result.

        When ``t2`` is zero, each distinct vector gets its own canopy. When ``max_iterations`` is
        zero, no point is ever assigned.
        """
        return (
            Radii(self.t1, self.t2) if self.t2 > 0 and self.max_iterations > 0 else None
        )
