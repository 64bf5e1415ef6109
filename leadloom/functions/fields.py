"""Parsers for ad log text fields. Nothing is trimmed or case-folded unless stated."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    split,
    when,
)

from leadloom.config import SegmentRules

# Captures the second '='-delimited token of the first ';'-delimited entry containing 'jy='.
_TAG_PATTERN = r"(?:^|;)(?=[^;]*?jy=)[^;=]*+=([^;=]*+)"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def user_tag(custom_targeting: Column | str) -> Column:
    """Extract the visitor tag from ``key=value;key=value`` pairs; empty if there is none."""
    return regexp_extract(null_to_empty(custom_targeting), _TAG_PATTERN, 1)


def split_segment_list(segment_list: Column | str) -> Column:
    """Split a segment list on commas if it contains any, otherwise on pipes."""
    text = null_to_empty(segment_list)
    return split(text, when(text.contains(","), ",").otherwise(r"\|"))


def has_segments(segment_list: Column | str) -> Column:
    """Check whether a segment list contains at least one non-empty token."""
    return ~null_to_empty(segment_list).rlike(r"^(?:,*+|\|*+)\z")


def shows_lead(segment_list: Column | str, rules: SegmentRules) -> Column:
    """Check whether any token in a segment list is a lead id."""
    # Prefilter by substring: few rows contain a lead id, and this is much cheaper than splitting.
    has_substring_match = lit(False)
    for token in rules.lead_tokens:
        has_substring_match |= null_to_empty(segment_list).contains(token)
    return has_substring_match & arrays_overlap(
        split_segment_list(segment_list), lit(rules.lead_tokens)
    )


def is_canonical_positive_int(text: Column | str) -> Column:
    """Check for a positive integer in ASCII digits, without padding or leading zeros."""
    return null_to_empty(text).rlike(r"^[1-9][0-9]*\z")


def parse_padded_int(text: Column | str, max_digits: int) -> Column:
    """Parse up to `max_digits` ASCII digits, optionally space-padded; null if invalid."""
    return regexp_extract(text, rf"^ *([0-9]{{1,{max_digits}}}) *\z", 1).try_cast(
        "bigint"
    )


def literal_pattern(character: Column) -> Column:
    """Build a ``split`` pattern that matches the character literally.

    A single character, escaped only when necessary, lets the JVM split without compiling a regex.
    """
    return regexp_replace(character, r"([.$|()\[{^?*+\\])", r"\\$1")


def file_day(file_name: Column | str) -> Column:
    """Extract the date (the first eight consecutive digits) from a log file name, or null."""
    return regexp_substr(file_name, lit("[0-9]{8}"))
