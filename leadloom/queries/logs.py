"""Data quality checks that the delivered logs are parseable and suitable for training."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.config import LogOptions
from leadloom.operators import quality
from leadloom.queries.shared_sql import LOG_ROWS, VIEWS, build_log_rows_cte
from leadloom.sources.logs import ParsedLog, parse_log_lines
from leadloom.sources.scratch import materialize, scratch_path
from leadloom.sources.warehouse import Warehouse


def log_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each file's delimiter, layout and header, blank, short, long and good line counts."""
    return quality.audit_files(Warehouse(spark, folder).log_lines)


LOG_FILE_AUDIT_SQL = """
WITH headers AS (
    SELECT file_name, arg_min(raw_line, line_no) AS header, nullif(header[5], '') AS delimiter,
        if(delimiter IS NULL, [header], split(header, delimiter)) AS names
    FROM log_lines GROUP BY file_name),
shapes AS (
    SELECT *, if(delimiter IS NULL, 1, len(split(raw_line, delimiter))) - len(names) AS surplus,
        CASE WHEN raw_line = header THEN 'header' WHEN raw_line = '' THEN 'blank'
             WHEN surplus < 0 THEN 'short' WHEN surplus > 0 THEN 'long' ELSE 'good' END AS shape
    FROM log_lines JOIN headers USING (file_name))
SELECT file_name, delimiter, len(names)::INT AS n_fields,
    list_has_all(names, ['MetroId', 'Metro', 'CustomTargeting', 'AudienceSegmentIds'])
        AS has_needed,
    header = (SELECT arg_min(header, file_name) FROM headers) AS same_as_first,
    count(*) AS n_lines, count(*) FILTER (shape = 'header') AS n_headers,
    count(*) FILTER (shape = 'blank') AS n_blank, count(*) FILTER (shape = 'short') AS n_short,
    count(*) FILTER (shape = 'long') AS n_long, count(*) FILTER (shape = 'good') AS n_good
FROM shapes GROUP BY file_name, delimiter, names, header
"""


def log_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """List distinct log headers with their required field positions and first and last files."""
    return quality.distinct_layouts(Warehouse(spark, folder).log_lines)


LOG_LAYOUTS_SQL = """
WITH headers AS (
    SELECT file_name, arg_min(raw_line, line_no) AS header, nullif(header[5], '') AS delimiter,
        if(delimiter IS NULL, [header], split(header, delimiter)) AS names
    FROM log_lines GROUP BY file_name)
SELECT header, delimiter, len(names)::INT AS n_fields,
    list_position(names, 'MetroId') AS metro_id_position,
    list_position(names, 'Metro') AS metro_position,
    list_position(names, 'CustomTargeting') AS custom_targeting_position,
    list_position(names, 'AudienceSegmentIds') AS audience_segment_ids_position,
    count(*) AS n_files, min(file_name) AS first_file, max(file_name) AS last_file
FROM headers GROUP BY header, delimiter, names
"""


def log_rows_mixed_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each log file using its own header, for periods that span a schema change."""
    parsed_log = parse_log_lines(Warehouse(spark, folder).log_lines, own_headers=True)
    rejects = ParsedLog(materialize(parsed_log.lines.filter("kind <> 'row'")))
    rejects.set_aside(
        scratch_path(spark, "rejects"), LogOptions(stop_on_bad_header=False)
    )
    return parsed_log.rows


LOG_ROWS_MIXED_LAYOUTS_SQL = f"""
WITH {build_log_rows_cte("PARTITION BY file_name ORDER BY line_no")} SELECT * FROM log_rows
"""


def malformed_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines rejected when all files are parsed using the first header, with reasons."""
    return parse_log_lines(Warehouse(spark, folder).log_lines).malformed


MALFORMED_LOG_LINES_SQL = f"""
WITH {LOG_ROWS}
SELECT file_name, line_no, if(list_count(places) < 4, 'bad_header', 'too_short') AS reason, raw_line
FROM split_lines ANTI JOIN log_rows USING (file_name, line_no)
"""


def daily_log_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count hours covered, new impressions, and late or incomplete rows per delivery day."""
    return quality.daily_quality(Warehouse(spark, folder).impressions)


DAILY_LOG_QUALITY_SQL = f"""
WITH {VIEWS}
SELECT log_day, count(*) AS n_rows, count(DISTINCT log_hour) AS n_hours,
    count(DISTINCT impression_id) FILTER (log_day = first_day) AS n_new_ids,
    count(*) FILTER (event_time IS NULL) AS n_no_time,
    count(*) FILTER (epoch_us(event_time) < epoch_us(log_day + to_hours(log_hour))) AS n_late,
    count(*) FILTER (user_tag = '') AS n_untagged,
    count(*) FILTER (list_distinct(tokens) = ['']) AS n_no_segments,
    count(*) FILTER (NOT regexp_full_match(metro_id, '[1-9][0-9]*')) AS n_bad_metro
FROM (SELECT *, min(log_day) OVER (PARTITION BY impression_id) AS first_day FROM views)
GROUP BY log_day
"""
