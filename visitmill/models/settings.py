"""Hyperparameters for the gradient-boosted model."""

from dataclasses import dataclass
from random import Random


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for tree training and early stopping.

    Boosting stops after ``patience`` consecutive trees without validation improvement, or at ``round_limit`` trees.
    ``row_share`` is the fraction of rows sampled per tree and ``feature_share`` the fraction of features per split.
    MLlib does not regularize leaf values, so ``min_leaf_rows`` keeps leaves from overfitting individual rows.

    Each step trains trees in parallel until their learning rates sum to ``step_rate``. Use 0 for one tree per step.
    """

    round_limit: int = 10_000
    patience: int = 100
    learning_rate: float = 0.019732
    max_leaves: int = 34
    min_leaf_rows: int = 20
    row_share: float = 0.876
    feature_share: float = 0.85
    max_bins: int = 255
    step_rate: float = 0.5
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(
                self.round_limit, self.patience, self.min_leaf_rows, self.max_leaves - 1
            )
            < 1
        ):
            raise ValueError(
                "round_limit, patience and min_leaf_rows must be at least 1, and max_leaves at least 2"
            )
        if not (0 < self.learning_rate <= 1 and 0 <= self.step_rate <= 1):
            raise ValueError(
                "learning_rate must be above 0, step_rate at least 0, and both at most 1"
            )

    @property
    def trees_per_step(self) -> int:
        return max(1, int(self.step_rate / self.learning_rate))

    @property
    def max_depth(self) -> int:
        """The largest depth at which a full tree stays within ``max_leaves``, since trees grow level-wise."""
        return self.max_leaves.bit_length() - 1

    @property
    def binning(self) -> tuple[int, float, int]:
        """The settings that determine feature binning and the first tree's row sample."""
        return self.max_bins, self.row_share, self.seed

    def trees_after(self, n_before: int) -> int:
        """Return the number of trees in the step that follows ``n_before`` trees."""
        return min(self.trees_per_step, self.round_limit - n_before) if n_before else 1

    def seed_after(self, n_before: int) -> int:
        """Return the seed for the step that follows ``n_before`` trees."""
        return Random(f"{self.seed}/{n_before}").getrandbits(31)


DEFAULT_SETTINGS = BoostingSettings()
