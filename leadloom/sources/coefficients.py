"""Read and write JSON coefficient files: ``[model id, {"segment id": weight, ...}]``.

They are keyed by segment id instead of column, so other systems can score without the master list.
"""

import json
import posixpath

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    inline,
    input_file_name,
    lit,
    map_from_entries,
    pandas_udf,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from leadloom.functions.logistic import weight_at
from leadloom.sources.master_list import with_tokens
from leadloom.sources.scratch import materialize
from leadloom.sources.text_files import get_common_folder, plain_path, write_named_files

_PARSED_SCHEMA = (
    "model_id STRING, segment_keys ARRAY<STRING>, weights ARRAY<DOUBLE>, fault STRING"
)


class _JsonInteger(str):
    """A JSON integer, stored as text to support arbitrarily large values."""


def render_coefficient_files(models: DataFrame, master: DataFrame) -> DataFrame:
    """Return one ``file_name, json_text`` row per model whose id is a non-negative integer.

    Each file includes every master list segment, using the weight at its highest column number.
    """
    sorted_segments = sort_array(collect_list(struct("column_no", "segment_key")))
    segments = _get_columns_by_segment_key(master).agg(sorted_segments).scalar()
    pairs = transform(
        "segments",
        lambda segment: struct(
            segment.segment_key, weight_at("weights", segment.column_no - 1)
        ),
    )
    json_text = format_string("[%s,%s]", "model_id", to_json(map_from_entries(pairs)))
    return (
        models.where(col("model_id").rlike(r"^(0|[1-9][0-9]*)\z"))
        .withColumn("segments", segments)
        .select(
            concat("model_id", lit(".json")).alias("file_name"),
            json_text.alias("json_text"),
        )
    )


def write_coefficient_files(models: DataFrame, master: DataFrame, folder: str) -> None:
    """Write each model to a new file, ``<folder>/<model id>.json``."""
    lines = render_coefficient_files(models, master).select(
        "file_name", lit(1).alias("line_no"), col("json_text").alias("raw_line")
    )
    write_named_files(lines, folder)


def read_coefficient_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a folder, or matching a glob, as ``file_name, json_text`` rows."""
    texts = spark.read.text(path, wholetext=True)
    # Spark lists empty files but returns no rows for them.
    uris = texts.inputFiles()
    root = get_common_folder(uris)
    file_names = [(uri, posixpath.relpath(plain_path(uri), root)) for uri in uris]
    return (
        spark.createDataFrame(file_names, "uri STRING, file_name STRING")
        .join(texts.withColumn("uri", input_file_name()), "uri", "left")
        .select("file_name", coalesce("value", lit("")).alias("json_text"))
    )


def validate_coefficient_files(files: DataFrame) -> DataFrame:
    """Parse files into ``file_name, model_id, segment_keys, weights, status``.

    The status is ``accepted``, ``superseded`` (a valid file for the same model sorts later by
    name), or an error code: ``not_json``, ``wrong_shape`` or ``weight_not_a_number``.
    """
    parse_udf = pandas_udf(_parse_batch, _PARSED_SCHEMA)
    parsed = materialize(
        files.select("file_name", parse_udf("json_text").alias("file")).select(
            "file_name", "file.*"
        )
    )
    latest_files = parsed.groupBy("model_id").agg(F.max("file_name").alias("newest"))
    version_status = when(col("file_name") == col("newest"), "accepted").otherwise(
        "superseded"
    )
    return parsed.join(latest_files, "model_id", "left").select(
        "file_name",
        "model_id",
        "segment_keys",
        "weights",
        coalesce("fault", version_status).alias("status"),
    )


def get_accepted_weights(validated_files: DataFrame, master: DataFrame) -> DataFrame:
    """Return accepted files' ``model_id, segment_key, weight`` with the current ``column_no``."""
    pairs = inline(arrays_zip("segment_keys", "weights")).alias("segment_key", "weight")
    return (
        validated_files.where(col("status") == "accepted")
        .select("model_id", pairs)
        .join(_get_columns_by_segment_key(master), "segment_key", "left")
        .select("model_id", "segment_key", "weight", "column_no")
    )


def _get_columns_by_segment_key(master: DataFrame) -> DataFrame:
    key = col("token").alias("segment_key")
    return with_tokens(master).groupBy(key).agg(F.max("column_no").alias("column_no"))


def _parse_batch(texts: pd.Series) -> pd.DataFrame:
    columns = ["model_id", "segment_keys", "weights", "fault"]
    return pd.DataFrame([_parse_file(text) for text in texts], columns=columns)


def _parse_file(text: str) -> tuple:
    """Parse one file strictly; Spark's JSON readers accept trailing text and quoted numbers."""
    try:
        document = json.loads(
            text,
            parse_int=_JsonInteger,
            parse_constant=_reject_json_constant,
            object_pairs_hook=tuple,
        )
    except (ValueError, RecursionError):
        return None, None, None, "not_json"
    match document:
        case list([_JsonInteger() as model_id, tuple() as pairs]):
            # A key may contain an escaped lone surrogate, which cannot be stored as UTF-8.
            weights = {
                key.encode(errors="replace").decode(): value for key, value in pairs
            }
            if not all(
                isinstance(value, float | _JsonInteger) for value in weights.values()
            ):
                return None, None, None, "weight_not_a_number"
            normalized_id = "0" if model_id == "-0" else str(model_id)
            return (
                normalized_id,
                list(weights),
                list(map(float, weights.values())),
                None,
            )
    return None, None, None, "wrong_shape"


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
