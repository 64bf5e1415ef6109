"""Class balancing for leads (the minority class) and train/test splitting.

Sampling with replacement gives each point a Poisson-distributed number of copies. If each copy is
assigned to a split independently, the train and test counts are also independent Poisson variables.
Both counts are therefore drawn directly and used as training weights, without duplicating rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    transform,
    try_divide,
    when,
)

from leadloom.config import Sampling
from leadloom.functions.draws import poisson, uniform
from leadloom.operators.profiles import PROFILE
from leadloom.sources.scratch import materialize

_COPIES_PER_CHUNK = 10_000
_SPLITS = ("train", "test")


@dataclass(frozen=True)
class SamplingRates:
    """Class counts and the expected number of copies per lead and per non-lead."""

    n_users: int
    n_leads: int
    lead: float
    other: float

    @property
    def expected_copies(self) -> Column:
        """The sampling rate for a point's ``label``."""
        return when(col("label") == 1, self.lead).otherwise(self.other)


def compute_class_balance(
    labeled: DataFrame, sampling: Sampling = Sampling(), *by: str
) -> DataFrame:
    """Compute class counts and the sampling rates that balance them, optionally grouped by `by`.

    If there are no leads, there is nothing to balance and both rates are 1.
    """
    n_users = col("n_users")
    n_leads = col("n_leads")
    ratio = n_users / n_leads if sampling.exact_ratio else expr("n_users DIV n_leads")
    lead_size = n_leads * col("lead_copies")
    size = lead_size + (n_users - n_leads) * col("other_copies")
    return (
        labeled.groupBy(*by)
        .agg(count("*").alias("n_users"), count_if(col("label") == 1).alias("n_leads"))
        .withColumn(
            "lead_copies", when(n_leads > 0, ratio * sampling.lead_share).otherwise(1.0)
        )
        .withColumn(
            "other_copies", when(n_leads > 0, 1 - sampling.lead_share).otherwise(1.0)
        )
        .withColumns(
            {"expected_size": size, "expected_lead_share": try_divide(lead_size, size)}
        )
    )


def compute_sampling_rates(
    labeled: DataFrame, sampling: Sampling = Sampling()
) -> SamplingRates:
    """Compute the national rates. This triggers an action, so `labeled` should be materialized."""
    row = compute_class_balance(labeled, sampling).first()
    return SamplingRates(row.n_users, row.n_leads, row.lead_copies, row.other_copies)


def with_class_weights(
    points: DataFrame, sampling: Sampling = Sampling(), by: str | None = None
) -> DataFrame:
    """Materialize the points and add their expected copy counts as a deterministic ``weight``.

    If `by` is given, classes are balanced separately for each value of that column.
    """
    points = materialize(points)
    if by is None:
        return points.withColumn(
            "weight", compute_sampling_rates(points, sampling).expected_copies
        )
    rates = materialize(compute_class_balance(points, sampling, by))
    weight = when(col("label") == 1, col("lead_copies")).otherwise(col("other_copies"))
    return points.join(rates, by).select(*points.columns, weight.alias("weight"))


def with_copy_counts(
    points: DataFrame, rates: SamplingRates, sampling: Sampling = Sampling(), *by: str
) -> DataFrame:
    """Draw each point's ``train_copies`` and ``test_copies``, independently per value of `by`."""
    with_draws = points.withColumns(
        {f"{split}_draw": _draw(split, sampling, *by) for split in _SPLITS}
    )
    train, test = _train_test_copies(
        rates, sampling, col("train_draw"), col("test_draw")
    )
    with_counts = with_draws.withColumns({"train_copies": train, "test_copies": test})
    return with_counts.drop("train_draw", "test_draw")


def train_copies_by_run(
    rates: SamplingRates, sampling: Sampling, n_runs: int
) -> Column:
    """Return an array of a point's training copy counts in `n_runs` independent samples."""

    def draw_train_copies(run: Column) -> Column:
        return _train_test_copies(
            rates, sampling, *(_draw(split, sampling, run) for split in _SPLITS)
        )[0]

    return transform(lit([str(run) for run in range(n_runs)]), draw_train_copies)


def draw_sample(points: DataFrame, sampling: Sampling = Sampling()) -> DataFrame:
    """Return the sample used in training, one row per copy, with ``copy_no, side, on_both_sides``."""
    points = materialize(points)
    rates = compute_sampling_rates(points, sampling)
    n_copies = col("train_copies") + col("test_copies")
    # Copies are identical, so any range of copy numbers can be assigned to the training split.
    offset = floor(uniform("first copy", sampling.seed, *PROFILE) * n_copies)
    is_train = (col("copy_no") + offset) % n_copies < col("train_copies")

    chunks = (
        with_copy_counts(points, rates, sampling)
        .filter(n_copies > 0)
        .withColumn(
            "first", explode(sequence(lit(1), n_copies, lit(_COPIES_PER_CHUNK)))
        )
    )
    if rates.lead > _COPIES_PER_CHUNK:
        # A few leads make up half of the sample; repartition to avoid skew when writing their copies.
        chunks = chunks.repartition(
            points.sparkSession.sparkContext.defaultParallelism, *PROFILE, "first"
        )
    last_copy_no = least(n_copies, col("first") + _COPIES_PER_CHUNK - 1)
    return chunks.withColumn(
        "copy_no", explode(sequence("first", last_copy_no))
    ).select(
        *points.columns,
        "copy_no",
        _split_label(is_train),
        (least("train_copies", "test_copies") > 0).alias("on_both_sides"),
    )


def split_visitors(profiles: DataFrame, sampling: Sampling = Sampling()) -> DataFrame:
    """Add a train/test ``side`` based only on the user tag, so it is stable as the logs grow."""
    return profiles.select("*", _split_label(_is_train_visitor(sampling)))


def with_folds(profiles: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Add a ``fold`` from 1 to `n_folds`, shared by all profiles with the same user tag."""
    fold = floor(uniform("fold", seed, "user_tag") * n_folds) + 1
    return profiles.withColumn("fold", fold.cast("int"))


def _draw(split: str, sampling: Sampling, *by: Column | str) -> Column:
    return uniform(f"{split} copies", sampling.seed, *by, *PROFILE)


def _train_test_copies(
    rates: SamplingRates, sampling: Sampling, train_draw: Column, test_draw: Column
) -> tuple[Column, Column]:
    if rates.n_leads:
        train = _draw_copies(rates, sampling.train_share, train_draw)
        test = _draw_copies(rates, 1 - sampling.train_share, test_draw)
    else:
        train = (train_draw < sampling.train_share).cast("int")
        test = 1 - train
    if not sampling.split_by_visitor:
        return train, test
    is_train = _is_train_visitor(sampling)
    return when(is_train, train + test).otherwise(0), when(is_train, 0).otherwise(
        train + test
    )


def _draw_copies(rates: SamplingRates, share: float, draw: Column) -> Column:
    lead_copies = poisson(rates.lead * share, draw)
    other_copies = poisson(rates.other * share, draw)
    return when(col("label") == 1, lead_copies).otherwise(other_copies)


def _is_train_visitor(sampling: Sampling) -> Column:
    return uniform("visitor side", sampling.seed, "user_tag") < sampling.train_share


def _split_label(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("test").alias("side")
