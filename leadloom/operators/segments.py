"""Map segment ids and log tokens to model columns using the master list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    map_from_entries,
    posexplode,
    regexp_substr,
    struct,
    transform,
    when,
)

from leadloom.config import SegmentRules
from leadloom.operators.ordering import with_running_totals
from leadloom.sources.master_list import model_width, width_column, with_tokens
from leadloom.sources.scratch import materialize

_CANONICAL_ID_PATTERN = r"^(0|[1-9][0-9]{0,17})\z"


def token_index(master: DataFrame, rules: SegmentRules = SegmentRules()) -> DataFrame:
    """Build a lookup table with one ``token, segment_id, feature`` row per master list id.

    The feature index is the id's highest column number minus one, or null if the id is excluded.
    """
    feature = when(~col("token").isin(rules.excluded_tokens), col("column_no") - 1)
    return _max_column_per_segment(master).select(
        "token", "segment_id", feature.alias("feature")
    )


def build_master_and_models(model_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build a master list and models from ``model_id, segment_keys, weights``, one column per key.

    Each key is used as its entry's token and name, and as its id if it is a canonical integer.
    """
    token_weights = inline(arrays_zip("segment_keys", "weights")).alias(
        "token", "weight"
    )
    weights = model_files.select("model_id", token_weights)
    keys = weights.select("token", lit(1).alias("n")).distinct()
    master = materialize(
        with_running_totals(keys, asc("token"), "n").select(
            col("n_so_far").cast("int").alias("column_no"),
            regexp_substr("token", lit(_CANONICAL_ID_PATTERN))
            .cast("bigint")
            .alias("segment_id"),
            col("token").alias("segment_name"),
            "token",
        )
    )
    return master, _build_dense_models(
        model_files, weights.join(master, "token"), model_width(master)
    )


def moved_segments(old_master: DataFrame, new_master: DataFrame) -> DataFrame:
    """Return ``token, old_column_no, column_no`` for the ids moved or dropped in `new_master`."""
    old_columns = _max_column_per_segment(old_master).select(
        "token", col("column_no").alias("old_column_no")
    )
    joined = old_columns.join(
        _max_column_per_segment(new_master).drop("segment_id"), "token", "left"
    )
    return joined.filter(~col("old_column_no").eqNullSafe(col("column_no")))


def remap_weights(
    models: DataFrame, old_master: DataFrame, new_master: DataFrame
) -> DataFrame:
    """Remap model weights from the columns of one master list to another, matching on segment id.

    If several ids map to the same new column, their weights are averaged.
    """
    old_features = _max_column_per_segment(old_master).select(
        "token", (col("column_no") - 1).alias("feature")
    )
    weights = (
        models.select("model_id", posexplode("weights").alias("feature", "weight"))
        .join(old_features, "feature")
        .join(_max_column_per_segment(new_master), "token")
        .groupBy("model_id", "column_no")
        .agg(avg("weight").alias("weight"))
    )
    return _build_dense_models(models, weights, model_width(new_master))


def resolve_segments(
    master: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Deduplicate by segment id, keeping the highest column number and name, and add ``role``."""
    role = (
        when(col("segment_id").isin(list(rules.lead_ids)), "lead")
        .when(col("segment_id").isin(list(rules.ignored_ids)), "excluded")
        .otherwise("feature")
    )
    return (
        master.groupBy("segment_id")
        .agg(
            F.max(struct("column_no", "segment_name")).alias("winner"),
            count("*").alias("n_entries"),
        )
        .select("segment_id", "winner.*", "n_entries", role.alias("role"))
    )


def find_segment_collisions(
    master: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Extend `resolve_segments` with the count of other ids in the same column and the model width."""
    resolved = resolve_segments(master, rules)
    collision_counts = resolved.groupBy("column_no").agg(
        (count("*") - 1).alias("n_sharing")
    )
    return resolved.join(collision_counts, "column_no").select(
        "segment_id",
        "column_no",
        "segment_name",
        "n_entries",
        "n_sharing",
        "role",
        width_column(master).alias("width"),
    )


def _max_column_per_segment(master: DataFrame) -> DataFrame:
    grouped = with_tokens(master).groupBy("token", "segment_id")
    return grouped.agg(F.max("column_no").alias("column_no"))


def _build_dense_models(
    model_ids: DataFrame, weights: DataFrame, width: int
) -> DataFrame:
    """Build a dense ``weights`` array for every model from ``model_id, column_no, weight`` rows."""
    weight_map = map_from_entries(collect_list(struct("column_no", "weight")))
    sparse = (
        weights.filter(col("weight") != 0)
        .groupBy("model_id")
        .agg(weight_map.alias("used"))
    )
    dense = transform(
        array_repeat(lit(0.0), width),
        lambda zero, feature: coalesce(col("used")[feature + 1], zero),
    )
    all_models = model_ids.select("model_id").join(sparse, "model_id", "left")
    return materialize(all_models.select("model_id", dense.alias("weights")))
