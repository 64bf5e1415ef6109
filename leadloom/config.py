"""Lead model configuration: label definition, sampling and optimiser settings."""

from dataclasses import dataclass

NATIONAL_MODEL_ID = "0"
"""Id of the model trained on all visitors; the fallback for metros without their own model."""

ZERO_TOLERANCE = 1e-9
"""Weights and gradients below this magnitude are reported as zero."""


@dataclass(frozen=True)
class SegmentRules:
    """The audience segments that define the label, and those excluded from the features."""

    # The three buyer enquiry types. A visitor in any of these segments is a lead.
    lead_ids: tuple[int, ...] = (17532010, 17531770, 17531650)
    # Home-value enquiries, then the land, mobile home and foreclosure audiences.
    ignored_ids: tuple[int, ...] = (17553490, 17535490, 18230530, 17535370)

    @property
    def lead_tokens(self) -> list[str]:
        """The lead ids as strings, matching the log format."""
        return [str(segment_id) for segment_id in self.lead_ids]

    @property
    def excluded_tokens(self) -> list[str]:
        """All ids excluded from the features, as strings matching the log format."""
        return [str(segment_id) for segment_id in self.lead_ids + self.ignored_ids]


@dataclass(frozen=True)
class Sampling:
    """Class balancing and train/test split settings.

    Attributes:
        lead_share: target fraction of leads (the minority class) in the sample.
        exact_ratio: use the exact visitors-per-lead ratio instead of its integer part.
        train_share: probability that a sampled copy (or a visitor) goes to the training set.
        split_by_visitor: keep all copies of a visitor in the same split. Otherwise copies of a
            lead leak across train and test, which inflates the held-out accuracy.
        seed: the same seed gives the same sample, regardless of input order or partitioning.
    """

    lead_share: float = 0.5
    exact_ratio: bool = False
    train_share: float = 0.8
    split_by_visitor: bool = False
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.lead_share < 1:
            raise ValueError(
                f"lead_share must lie between 0 and 1, not {self.lead_share}"
            )
        if not 0 < self.train_share <= 1:
            raise ValueError(
                f"train_share must be above 0 and at most 1, not {self.train_share}"
            )


@dataclass(frozen=True)
class Descent:
    """Hyperparameters for full-batch proximal gradient descent on an L1-regularised log loss.

    Attributes:
        penalty: L1 regularisation strength; higher values select fewer segments.
        max_steps: maximum number of iterations per fit.
        step_size: initial learning rate; step ``t`` uses ``step_size / sqrt(t)``.
        tolerance: convergence threshold on the size of an update relative to the weights.
    """

    penalty: float = 0.005
    max_steps: int = 100
    step_size: float = 1.0
    tolerance: float = 0.001

    def __post_init__(self) -> None:
        if min(self.penalty, self.max_steps, self.tolerance) < 0 or self.step_size <= 0:
            raise ValueError(
                f"step_size must be positive and the rest not negative: {self}"
            )


@dataclass(frozen=True)
class LogOptions:
    """Parsing and error-handling options for raw log files.

    Attributes:
        own_headers: parse each file with its own header instead of the first file's.
        stop_on_bad_header: fail if a header lacks a required column. It is reported either way.
        stop_on_malformed: fail if any line is malformed. Such lines are quarantined either way.
    """

    own_headers: bool = False
    stop_on_bad_header: bool = True
    stop_on_malformed: bool = False


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for an end-to-end job.

    Attributes:
        drop_untagged: drop rows without a visitor tag. By default they form one
            anonymous profile per metro.
        prefer_exact_names: resolve a major metro by exact name match, if the log has one.
            By default the first row that contains the name as a substring is used.
    """

    segments: SegmentRules = SegmentRules()
    sampling: Sampling = Sampling()
    descent: Descent = Descent()
    logs: LogOptions = LogOptions()
    drop_untagged: bool = False
    prefer_exact_names: bool = False
