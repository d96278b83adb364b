"""Configuration options for an imputation run."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ImputeOptions:
    """Options that control which measurements are trusted and which gaps are imputed.

    Attributes:
        min_cov: Minimum total coverage for a site to be trusted.
        max_distance: Maximum distance, in bases, from a gap to each of its two neighbours.
            Zero or less disables the limit.
        collapse: Merge the two strands of each site. Disable this for methylation callers that
            already merge strands or that report no strand.
        keep_single_strand: Use the measurement of a site that was called on one strand only.
            By default such a site is treated as a gap.
        ceiling_quantile: Per-sample coverage quantile at or above which a site is treated as
            a pile-up of mismapped reads and marked untrusted.
    """

    min_cov: int = 10
    max_distance: int = 1000
    collapse: bool = True
    keep_single_strand: bool = False
    ceiling_quantile: float = 0.999

    def __post_init__(self) -> None:
        if not 0 <= self.ceiling_quantile <= 1:
            raise ValueError(
                f"ceiling_quantile must lie in 0..1, not {self.ceiling_quantile}"
            )

    @property
    def reach(self) -> int | None:
        """The distance limit, or None if it is disabled."""
        return self.max_distance if self.max_distance > 0 else None


@dataclass(frozen=True)
class SearchOptions:
    """Budgets and settings for the per-sample regression model search.

    Attributes:
        max_runtime_secs: Fitting time budget per sample, in seconds, summed across its tasks.
            The linear model always runs to completion.
        max_models: Maximum number of models per sample, excluding the stacked ensemble.
        seed: Random seed for fold assignment and the randomised learners.
        folds: Number of cross-validation folds.
        min_rows: Minimum number of training rows with both neighbours needed to model a sample.
        distance_bins: Number of bins per distance feature for tree models. Bin edges are derived
            from the data.
        percent_bins: Like ``distance_bins``, but for each neighbour's methylation.
        shared_boosting_rounds: Number of trees in the boosted candidate with absolute error loss.
            Only the shared model search includes this candidate, and 0 disables it.
    """

    max_runtime_secs: float = 3600
    max_models: int = 20
    seed: int = 1234
    folds: int = 3
    min_rows: int = 20
    distance_bins: int = 16
    percent_bins: int = 16
    shared_boosting_rounds: int = 16

    def __post_init__(self) -> None:
        if self.max_runtime_secs <= 0 or self.max_models < 1:
            raise ValueError("max_runtime_secs and max_models must be positive")
        if self.shared_boosting_rounds < 0:
            raise ValueError("shared_boosting_rounds must not be negative")
        if not 3 <= self.folds <= 10:
            raise ValueError(f"folds must lie in 3..10, not {self.folds}")
        if self.min_rows < 5 * self.folds:
            raise ValueError("min_rows must allow at least five rows per fold")
        if not all(2 <= n_bins <= 40 for n_bins in self.grid_shape):
            raise ValueError("distance_bins and percent_bins must lie in 2..40")

    @property
    def grid_shape(self) -> tuple[int, ...]:
        """Bins per feature, in the order of ``FEATURES``."""
        return (
            self.distance_bins,
            self.distance_bins,
            self.percent_bins,
            self.percent_bins,
        )
