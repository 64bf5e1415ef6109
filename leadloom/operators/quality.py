"""Data quality checks on the logs and the master list, to review before training a model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    nullif,
    regexp_replace,
    size,
    split,
    trim,
    unix_date,
    unix_micros,
    when,
)

from leadloom.functions.fields import (
    has_segments,
    is_canonical_positive_int,
    split_segment_list,
    user_tag,
)
from leadloom.operators.ordering import with_running_totals
from leadloom.operators.profiles import PROFILE, explode_tokens, with_profile_keys
from leadloom.operators.segments import token_index
from leadloom.sources.logs import REQUIRED_FIELDS, get_file_layouts
from leadloom.sources.master_list import width_column, with_tokens

_MICROS_PER_HOUR = 3_600_000_000
_WELL_FORMED_ID = r"^[1-9][0-9]{0,17}\z"


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's layout and count its ``file_name, line_no, raw_line`` rows by category."""
    layouts = get_file_layouts(lines)
    first_header = layouts.agg(min_by("header", "file_name")).scalar()
    n_fields = size(split("raw_line", col("pattern")))
    category = (
        when(col("raw_line") == col("header"), "n_headers")
        .when(col("raw_line") == "", "n_blank")
        .when(col("surplus") < 0, "n_short")
        .when(col("surplus") > 0, "n_long")
        .otherwise("n_good")
    )
    categories = ["n_headers", "n_blank", "n_short", "n_long", "n_good"]
    counts = (
        lines.join(layouts, "file_name")
        .withColumn("surplus", n_fields - col("n_fields"))
        .withColumn("shape", category)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            *(count_if(col("shape") == name).alias(name) for name in categories),
        )
    )
    return layouts.join(counts, "file_name").select(
        "file_name",
        "delimiter",
        "n_fields",
        (col("missing_names") == "").alias("has_needed"),
        (col("header") == first_header).alias("same_as_first"),
        "n_lines",
        *categories,
    )


def distinct_layouts(lines: DataFrame) -> DataFrame:
    """Summarize each distinct header: its required field positions and the files that use it."""
    position_cols = [
        nullif(col("positions")[index], lit(0)).alias(f"{name}_position")
        for index, name in enumerate(REQUIRED_FIELDS)
    ]
    return (
        get_file_layouts(lines)
        .groupBy("header", "delimiter", "n_fields", *position_cols)
        .agg(
            count("*").alias("n_files"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
    )


def daily_quality(impressions: DataFrame) -> DataFrame:
    """Count the hours, new impression ids, and late or incomplete rows per delivery day."""
    hour_start = (
        unix_date("log_day").cast("bigint") * 24 + col("log_hour")
    ) * _MICROS_PER_HOUR
    issue_conditions = {
        "n_no_time": col("event_time").isNull(),
        "n_late": unix_micros("event_time") < hour_start,
        "n_untagged": user_tag("custom_targeting") == "",
        "n_no_segments": ~has_segments("audience_segment_ids"),
        "n_bad_metro": ~is_canonical_positive_int("metro_id"),
    }
    daily_counts = impressions.groupBy("log_day").agg(
        count("*").alias("n_rows"),
        count_distinct("log_hour").alias("n_hours"),
        *(
            count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    new_id_counts = (
        impressions.groupBy("impression_id")
        .agg(F.min("log_day").alias("log_day"))
        .groupBy("log_day")
        .agg(count("*").alias("n_new_ids"))
    )
    return (
        daily_counts.join(new_id_counts, "log_day", "left")
        .fillna({"n_new_ids": 0})
        .select("log_day", "n_rows", "n_hours", "n_new_ids", *issue_conditions)
    )


def find_unknown_tokens(impressions: DataFrame, master: DataFrame) -> DataFrame:
    """Return tokens missing from the master list, with their kind, frequency and date range."""
    known_tokens = token_index(master).select("token")
    token = explode(array_distinct(split_segment_list("audience_segment_ids")))
    # Nearly all tokens are in the master list, so parse user tags only after the anti join.
    unmatched_rows = (
        impressions.withColumn("token", token)
        .filter(col("token") != "")
        .join(known_tokens, "token", "left_anti")
    )
    normalized = regexp_replace(trim("token"), "^0+", "")
    kind = (
        when(col("meant").isNotNull(), "misspelt")
        .when(col("token").rlike(_WELL_FORMED_ID), "unlisted")
        .otherwise("junk")
    )
    return (
        with_profile_keys(unmatched_rows)
        .groupBy("token")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(*PROFILE).alias("n_users"),
            F.min("log_day").alias("first_day"),
            F.max("log_day").alias("last_day"),
        )
        .join(
            known_tokens.withColumnRenamed("token", "meant"),
            normalized == col("meant"),
            "left",
        )
        .select(
            "token", kind.alias("kind"), "n_rows", "n_users", "first_day", "last_day"
        )
    )


def extend_master_list(master: DataFrame, impressions: DataFrame) -> DataFrame:
    """Append an entry flagged ``is_new`` for each well-formed id that appears only in the logs.

    New ids get column numbers after the existing ones, so that saved model weights stay aligned.
    """
    unlisted_ids = (
        explode_tokens(impressions.select("audience_segment_ids"))
        .join(token_index(master), "token", "left_anti")
        .distinct()
        .filter(col("token").rlike(_WELL_FORMED_ID))
        .select(
            col("token").try_cast("bigint").alias("segment_id"), lit(1).alias("n_ids")
        )
    )
    new_entries = with_running_totals(unlisted_ids, asc("segment_id"), "n_ids").select(
        (width_column(master) + col("n_ids_so_far")).cast("int").alias("column_no"),
        "segment_id",
        lit("").alias("segment_name"),
        lit(True).alias("is_new"),
    )
    existing_entries = master.withColumn("is_new", lit(False))
    return existing_entries.unionByName(
        with_tokens(new_entries).select(*existing_entries.columns)
    )
