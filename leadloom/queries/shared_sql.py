"""Common table expressions (CTEs) and SQL fragments shared by the queries."""

LEAD_TOKENS = "['17532010', '17531770', '17531650']"
EXCLUDED_TOKENS = f"({LEAD_TOKENS} || ['17553490', '17535490', '18230530', '17535370'])"
SCORE_BUCKET = "least(floor(10 * score), 9)::INT"


def build_views_cte(source: str) -> str:
    """Build the ``views`` CTE: log rows with their user tag, segment tokens and lead flag."""
    return f"""
views AS (
    SELECT * REPLACE (coalesce(metro_id, '') AS metro_id),
        coalesce(split(list_filter(split(coalesce(custom_targeting, ''), ';'),
                                   lambda piece: contains(piece, 'jy='))[1], '=')[2], '')
            AS user_tag,
        CASE WHEN contains(audience_segment_ids, ',') THEN split(audience_segment_ids, ',')
             ELSE split(coalesce(audience_segment_ids, ''), '|') END AS tokens,
        list_has_any(tokens, {LEAD_TOKENS}) AS shows_lead
    FROM {source})"""


def build_profiles_cte(source: str, extra_keys: str = "") -> str:
    """Build the ``profiles`` CTE, grouped by user tag, metro and any `extra_keys` columns."""
    group_keys = ", ".join(filter(None, [extra_keys, "user_tag, metro_id"]))
    return f"""
profiles AS (
    SELECT {group_keys}, list_sort(list_distinct(flatten(list(tokens)))) AS segments,
        bool_or(shows_lead)::INT AS label
    FROM {source} GROUP BY {group_keys})"""


def build_log_rows_cte(header_window: str) -> str:
    """Build the ``split_lines`` and ``log_rows`` CTEs; each window's first line is its header."""
    return f"""
split_lines AS (
    SELECT *, split(header, header[5]) AS names, split(raw_line, header[5]) AS fields,
        list_transform(['MetroId', 'Metro', 'CustomTargeting', 'AudienceSegmentIds'],
                       lambda name: list_position(names, name)) AS places
    FROM (SELECT *, first_value(raw_line) OVER ({header_window}) AS header FROM log_lines)
    WHERE raw_line <> header),
log_rows AS (
    SELECT file_name, line_no, nullif(regexp_extract(file_name, '[0-9]{{8}}'), '') AS file_day,
        fields[places[1]] AS metro_id, fields[places[2]] AS metro,
        fields[places[3]] AS custom_targeting, fields[places[4]] AS audience_segment_ids
    FROM split_lines WHERE list_count(places) = 4 AND len(fields) >= list_max(places))"""


def build_auc_cte(cte_name: str, source: str, margin: str = "margin") -> str:
    """Build a CTE computing the AUC per ``model_id`` in `source` from the mean ranks of leads."""
    return f"""
{cte_name} AS (
    SELECT model_id, sum(label)::BIGINT AS n_leads, count(*) - n_leads AS n_others,
        (sum(mean_rank * label) - n_leads * (n_leads + 1) / 2) / nullif(n_leads * n_others, 0)
            AS auc
    FROM (SELECT model_id, label,
              rank() OVER (PARTITION BY model_id ORDER BY {margin})
              + (count(*) OVER (PARTITION BY model_id, {margin}) - 1) / 2 AS mean_rank
          FROM {source})
    GROUP BY model_id)"""


def imported_scores(model_ids_sql: str) -> str:
    """Build the ``imported_scores`` CTE, scoring profiles by token with the selected models."""
    return f"""
imported_scores AS (
    SELECT user_tag, metro_id, model_id, 1 / (1 + exp(-coalesce(sum(weight), 0))) AS score
    FROM (SELECT user_tag, metro_id, if(metro_id IN ({model_ids_sql}), metro_id, '0') AS model_id,
              unnest(segments) AS segment_key FROM profiles)
    LEFT JOIN (FROM imported WHERE NOT list_contains({EXCLUDED_TOKENS}, segment_key))
        USING (model_id, segment_key)
    GROUP BY user_tag, metro_id, model_id)"""


LOG_ROWS = build_log_rows_cte("ORDER BY file_name, line_no")
VIEWS = build_views_cte("impressions")
PROFILES = f"{VIEWS}, {build_profiles_cte('views')}"

MASTER = """
master_fields AS (
    SELECT *, split(raw_line, ',') AS fields,
        len(fields) >= 3 AND regexp_full_match(fields[1], ' *[0-9]{1,9} *')
            AND regexp_matches(fields[1], '[1-9]')
            AND regexp_full_match(fields[2], ' *[0-9]{1,18} *') AS is_valid
    FROM master_lines WHERE raw_line <> (SELECT arg_min(raw_line, line_no) FROM master_lines)),
master AS (
    SELECT DISTINCT try_cast(fields[1] AS INT) AS column_no,
        try_cast(fields[2] AS BIGINT) AS segment_id, fields[3] AS segment_name
    FROM master_fields WHERE is_valid),
listed AS (
    SELECT segment_id, segment_id::VARCHAR AS token, max(column_no) AS column_no
    FROM master GROUP BY segment_id),
model_width AS (SELECT coalesce(max(column_no), 0) AS width FROM master)"""

POINTS_FROM_PROFILES = f"""{MASTER},
usable AS (SELECT * FROM listed WHERE NOT list_contains({EXCLUDED_TOKENS}, token)),
points AS (
    SELECT *, coalesce((SELECT list(DISTINCT column_no - 1 ORDER BY column_no - 1)
                        FROM unnest(segments) AS held(token) JOIN usable USING (token)), [])
        AS features
    FROM profiles)"""
POINTS = f"{PROFILES}, {POINTS_FROM_PROFILES}"

WEIGHT_SUM = "coalesce(list_sum(list_transform(features, lambda f: weights[f + 1])), 0)"
SCORES_FROM_POINTS = f"""
routed AS (
    SELECT *, if(metro_id IN (SELECT model_id FROM saved_models), metro_id, '0') AS model_id
    FROM points),
scores AS (
    SELECT routed.*, round({WEIGHT_SUM}, 9) + 0.0 AS margin, 1 / (1 + exp(-margin)) AS score
    FROM routed LEFT JOIN saved_models USING (model_id))"""
SCORES = f"{POINTS}, {SCORES_FROM_POINTS}"
DAILY_SCORES = f"{VIEWS}, {build_profiles_cte('views', 'log_day')}, {POINTS_FROM_PROFILES}, {SCORES_FROM_POINTS}"

BALANCE = """
balance AS (
    SELECT count(*) AS n_users, count(*) FILTER (label = 1) AS n_leads,
        if(n_leads = 0, 1, 0.5 * (n_users // nullif(n_leads, 0)))::DOUBLE AS lead_copies,
        if(n_leads = 0, 1, 0.5)::DOUBLE AS other_copies
    FROM profiles),
class_weights AS (
    SELECT 1 AS label, lead_copies AS copies FROM balance
    UNION ALL SELECT 0, other_copies FROM balance)"""

METRO_LOOKUP = """
matches AS (
    SELECT metro_name, try_cast(metro_id AS INT) AS id, metro, file_name, line_no
    FROM log_rows JOIN major_metros ON contains(metro, metro_name)
    WHERE regexp_full_match(metro_id, ' *[0-9]{1,9} *')),
metro_lookup AS (
    SELECT metro_name, first(id ORDER BY file_name, line_no)::VARCHAR AS metro_id,
        first(metro ORDER BY file_name, line_no) AS matched_metro, count(DISTINCT id) AS n_ids
    FROM major_metros LEFT JOIN matches USING (metro_name) GROUP BY metro_name)"""

IMPORTED_WEIGHTS = """
documents_read AS (
    SELECT file_name, if(json_valid(json_text), json_text, 'null')::JSON AS document
    FROM coefficient_files),
shaped AS (
    SELECT file_name, document ->> 0 AS model_id, document -> 1 AS body FROM documents_read
    WHERE json_array_length(document) = 2 AND json_type(document, '$[0]') LIKE '%BIGINT'
        AND json_type(document, '$[1]') = 'OBJECT'),
pairs AS (
    SELECT file_name, item.* FROM shaped, json_each(body) AS item
    QUALIFY row_number() OVER (PARTITION BY file_name, key ORDER BY id DESC) = 1),
accepted AS (
    SELECT model_id, max(file_name) AS file_name FROM shaped
    WHERE file_name NOT IN (
        SELECT file_name FROM pairs WHERE type NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT'))
    GROUP BY model_id),
imported AS (
    SELECT model_id, key AS segment_key, try_cast(value AS DOUBLE) AS weight
    FROM accepted JOIN pairs USING (file_name))"""
