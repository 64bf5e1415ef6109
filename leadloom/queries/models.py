"""Queries for inspecting saved models and importing or exporting them as JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from leadloom.operators.explanations import rank_variables
from leadloom.plans.publish import import_coefficients
from leadloom.queries.shared_sql import IMPORTED_WEIGHTS, MASTER
from leadloom.sources.coefficients import (
    get_accepted_weights,
    validate_coefficient_files,
    read_coefficient_files,
    write_coefficient_files,
)
from leadloom.sources.scratch import scratch_path
from leadloom.sources.warehouse import Warehouse


def top_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 segments with the highest weights in each saved model."""
    tables = Warehouse(spark, folder)
    return rank_variables(tables.saved_models, tables.master)


TOP_VARIABLES_SQL = f"""
WITH {MASTER},
weight_table AS (
    SELECT model_id, generate_subscripts(weights, 1) AS column_no, unnest(weights) AS weight
    FROM saved_models)
SELECT model_id,
    (row_number() OVER (PARTITION BY model_id
                        ORDER BY weight DESC, column_no, segment_id, segment_name))::INT AS place,
    column_no, segment_id, segment_name, weight
FROM master JOIN weight_table USING (column_no)
WHERE weight <> 0 QUALIFY place <= 15
"""


def model_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write each saved model as a JSON file of weights by segment id, and read the files back."""
    tables = Warehouse(spark, folder)
    prefix = scratch_path(spark, "coefficients")
    write_coefficient_files(tables.saved_models, tables.master, prefix)
    exported_files = validate_coefficient_files(read_coefficient_files(spark, prefix))
    return get_accepted_weights(exported_files, tables.master).select(
        "model_id", col("segment_key").cast("bigint").alias("segment_id"), "weight"
    )


MODEL_JSON_EXPORT_SQL = f"""
WITH {MASTER}
SELECT model_id, segment_id, coalesce(weights[column_no], 0) AS weight
FROM saved_models JOIN listed ON regexp_full_match(model_id, '0|[1-9][0-9]*')
"""


def model_json_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import an earlier release's weights from its valid JSON files, mapped to current columns."""
    tables = Warehouse(spark, folder)
    output_path = scratch_path(spark, "imported")
    return import_coefficients(tables.coefficient_files, tables.master, output_path)


MODEL_JSON_IMPORT_SQL = f"""
WITH {MASTER}, {IMPORTED_WEIGHTS}
SELECT model_id, segment_key, weight, column_no
FROM imported LEFT JOIN listed ON token = segment_key
"""


def coefficient_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each JSON coefficient file's model, status and weight counts before import."""
    validated = validate_coefficient_files(Warehouse(spark, folder).coefficient_files)
    return validated.select(
        "file_name",
        "model_id",
        "status",
        array_size("weights").alias("n_weights"),
        array_size(F.filter("weights", lambda weight: weight != 0)).alias("n_nonzero"),
    )
