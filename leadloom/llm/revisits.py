"""Resolve a crawl's "not modified" revisit records to their original content.

A crawler stores no payload for a "304 Not Modified" response. The page as of that visit is the
latest earlier full response for the same URL, with updated headers, provided the validators match.
Validation and header updates follow the HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    get,
    greatest,
    isnull,
    last,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    trim,
    upper,
    when,
)

from leadloom.llm.corpus import let, find_duplicate_keys, unique_rows
from leadloom.llm.hot_keys import join_salted
from leadloom.sources.scratch import materialize

# Headers that a 304 never updates: hop-by-hop headers and those describing the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_URL_PATTERN = r"(?is)^(https?)://(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of `warc.parse_records`.

    The columns are ``record_id, url, canonical_url, date, outcome``, then ``original_id`` and
    ``original_date`` of the latest strictly earlier, untruncated response with status 200. The
    merged ``headers`` and the original ``payload`` are set only if `outcome` is ``resolved``.
    The other outcomes are ``no_original``, which includes revisits with no URL or date;
    ``mismatch``, if the validators or payload digests differ; and ``unconfirmed``, if only the
    response has validators.

    Timestamp ties between responses go to the highest id. Records without an id are dropped, and
    the rest are deduplicated by id. Null headers are treated as empty, and extra columns are
    ignored. Revisits may be arbitrarily skewed towards one URL or response. The input is scanned
    twice, and only the second scan reads payloads.
    """
    is_response = (
        (col("type") == "response") & (col("status") == 200) & isnull("truncated")
    )
    not_modified = col("profile").contains("/server-not-modified") | (
        col("status") == 304
    )
    captures_df = records_df.filter(
        is_response | ((col("type") == "revisit") & not_modified)
    ).select(
        "record_id",
        (col("type") == "response").alias("is_response"),
        "url",
        "date",
        "payload_digest",
        coalesce("headers", array()).alias("headers"),
        "payload",
    )
    revisit_fields = when(
        ~col("is_response"), struct("url", "payload_digest", "headers")
    ).alias("own")
    url_key = canonical_url(col("url")).alias("canonical_url")
    events_df = materialize(
        captures_df.select(url_key, "date", "is_response", "record_id", revisit_fields)
    )
    duplicate_ids = find_duplicate_keys(events_df, "record_id")
    deduplicate = partial(
        unique_rows, key="record_id", rank="date", repeated=duplicate_ids
    )
    originals_df = deduplicate(captures_df.filter("is_response")).select(
        col("record_id").alias("original_id"),
        struct("date", "payload_digest", "headers", "payload").alias("original"),
    )

    revisit = col("own")
    original = col("original")
    is_resolved = col("outcome") == "resolved"
    return (
        join_salted(
            _join_revisits_as_of(deduplicate(events_df)),
            originals_df,
            "original_id",
            ["record_id"],
            "left",
        )
        .withColumn("outcome", _classify_revisit(revisit, original))
        .select(
            "record_id",
            revisit.url.alias("url"),
            "canonical_url",
            "date",
            "outcome",
            "original_id",
            original.date.alias("original_date"),
            when(is_resolved, merge_headers(original.headers, revisit.headers)).alias(
                "headers"
            ),
            when(is_resolved, original.payload).alias("payload"),
        )
    )


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL so that URLs that web archives treat as equivalent compare equal.

    Strips the scheme, user info, ``www.``, default port, dot segments, trailing slash, tracking
    parameters and fragment. Lowercases the host, uppercases percent-escapes and sorts the query
    parameters. Anything other than an HTTP(S) URL is returned unchanged.
    """

    def parse_url(raw_url: Column) -> Column:
        groups = enumerate(("scheme", "host", "path", "query"), 1)
        parts = (
            regexp_extract(raw_url, _URL_PATTERN, n).alias(name) for n, name in groups
        )
        return struct(*parts)

    def is_significant_param(parameter: Column) -> Column:
        return (parameter != "") & ~parameter.rlike(_TRACKING_PARAMETER)

    def build_url(parts: Column) -> Column:
        host, is_https = lower(parts.host), lower(parts.scheme) == "https"
        https_host, http_host = (
            regexp_replace(host, f":({port})?$", "") for port in (443, 80)
        )
        host = regexp_replace(
            when(is_https, https_host).otherwise(http_host), r"^www\.|\.(?=:|$)", ""
        )
        query = array_join(
            sort_array(F.filter(split(parts.query, "&"), is_significant_param)), "&"
        )
        full_url = concat(host, lit("/"), _normalize_path(parts.path), lit("?"), query)
        return when(parts.scheme != "", _upper_case_escapes(rtrim(full_url, lit("?"))))

    return coalesce(let(parse_url(trim(url)), build_url), url)


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert `new_headers` into `stored_headers` by name, skipping those a 304 must not update."""
    connection = array_join(
        _filter_headers_by_name(new_headers, "connection").value, ","
    )
    protected_names = concat(
        lit(list(PROTECTED_HEADERS)), split(lower(connection), r"\s*,\s*")
    )

    def exclude_headers(headers: Column, names: Column) -> Column:
        return let(
            names,
            lambda n: F.filter(headers, lambda h: ~array_contains(n, _header_name(h))),
        )

    return let(
        exclude_headers(new_headers, protected_names),
        lambda updates: concat(
            exclude_headers(stored_headers, transform(updates, _header_name)), updates
        ),
    )


def _join_revisits_as_of(events_df: DataFrame) -> DataFrame:
    """As-of join each revisit to the preceding response for its URL, adding ``original_id``.

    Events are range-partitioned by URL and time, so a hot URL is spread across tasks. A revisit
    with no preceding response in its own partition uses the last one from earlier partitions.
    """
    sort_cols = ["canonical_url", "date", "is_response", "record_id"]
    eligible_df = events_df.filter(
        "NOT is_response OR canonical_url IS NOT NULL AND date IS NOT NULL"
    )
    partitioned_df = materialize(
        eligible_df.repartitionByRange(*sort_cols).withColumn(
            "part", spark_partition_id()
        )
    )
    last_response = F.max(when(col("is_response"), struct(*sort_cols))).alias("last")
    # This global window only processes one row per range partition.
    earlier_partitions = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = (
        partitioned_df.groupBy("part")
        .agg(last_response)
        .withColumn("last", F.max("last").over(earlier_partitions))
        .select("part", "last.canonical_url", col("last.record_id").alias("carried_id"))
    )
    url_window = Window.partitionBy("part", "canonical_url").orderBy(*sort_cols[1:])
    running_window = url_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest_response_id = last(
        when(col("is_response"), col("record_id")), ignorenulls=True
    )
    return materialize(
        partitioned_df.withColumn("nearest_id", latest_response_id.over(running_window))
        .filter("NOT is_response")
        .join(carryover_df, ["part", "canonical_url"], "left")
        .withColumn("original_id", coalesce("nearest_id", "carried_id"))
        .select("record_id", "canonical_url", "date", "own", "original_id")
    )


def _classify_revisit(revisit: Column, original: Column) -> Column:
    def get_header_values(name: str) -> list[Column]:
        return [
            get(_filter_headers_by_name(record.headers, name), 0).value
            for record in (revisit, original)
        ]

    def compare_validators(new: Column, old: Column) -> Column:
        return when(new == old, "resolved").otherwise("mismatch")

    (new_etag, old_etag), (new_modified, old_modified) = get_header_values(
        "etag"
    ), get_header_values("last-modified")
    digests = revisit.payload_digest, original.payload_digest
    return (
        when(original.isNull(), "no_original")
        .when(digests[0] != digests[1], "mismatch")
        # A weak ETag also matches a stored strong ETag with the same value, but not vice versa.
        .when(new_etag == concat(lit("W/"), old_etag), "resolved")
        .when(new_etag.isNotNull(), compare_validators(new_etag, old_etag))
        .when(new_modified.isNotNull(), compare_validators(new_modified, old_modified))
        .when(
            (digests[0] == digests[1]) | (old_etag.isNull() & old_modified.isNull()),
            "resolved",
        )
        .otherwise("unconfirmed")
    )


def _header_name(header: Column) -> Column:
    return lower(coalesce(header["name"], lit("")))


def _filter_headers_by_name(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: _header_name(header) == name)


def _normalize_path(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    segments = F.filter(split(path, "/"), lambda segment: ~segment.isin("", "."))
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def _upper_case_escapes(url: Column) -> Column:
    def upper_case_escape(part: Column, index: Column) -> Column:
        normalized = concat(upper(left(part, lit(2))), substr(part, lit(3)))
        return when(index > 0, normalized).otherwise(part)

    return array_join(transform(split(url, "%"), upper_case_escape), "%")
