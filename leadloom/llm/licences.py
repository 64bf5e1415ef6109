"""Detect licences by the digest of their canonical text.

Following the SPDX matching guidelines, the canonical form ignores case, whitespace, punctuation,
list markers, copyright lines and spelling variants. Any other change, even to a single word,
produces a different digest, so matching is exact rather than fuzzy.
"""

import re
import unicodedata
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lower, posexplode, sort_array, when

from leadloom.llm.corpus import (
    Batches,
    prepare_hash_join_side,
    split_text_batches,
    normalize_documents,
    sanitized_text,
)

# Maps spelling variants found in licence texts to their canonical spelling.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "acknowledgements": "acknowledgments",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "organisations": "organizations",
    "practise": "practice",
    "programme": "program",
    "programmes": "programs",
    "recognise": "recognize",
    "recognised": "recognized",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_WORD = re.compile(r"[^\W_]+")
_COPYRIGHT_LINE = re.compile(
    r"[\W_]*?(copyright:?\s*(\(c\)|©|\d{4}|[<\[{](year|yyyy))|©|\(c\)\s*\d{4})"
)
_LIST_MARKER = re.compile(r"\(?(\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\s+\S)")
_COMMENT_MARKS = " \t#*/;%>-"
_RIGHTS_RESERVED = "allrightsreserved"
# This many digests take about 20 MB, including their licence names.
_MAX_BROADCAST_DIGESTS = 200_000


def scan_licences(docs: DataFrame, known_licences: DataFrame) -> DataFrame:
    """Match documents against the ``(licence, text)`` rows in `known_licences`.

    Returns ``(doc_id, digest, licence, notices)``. `digest` is the hex SHA-256 of the full
    canonical text, and `licence` is the licence with that digest, if any. `notices` is the sorted
    list of licences with a text that matches the entire document or a complete paragraph or line.

    A text that is null, or empty in canonical form, matches nothing. If licences share a digest,
    the first by name is used. See `leadloom.llm.corpus` for how duplicate ids and other invalid
    rows are handled. Only digests are shuffled, never texts. The licence digests are broadcast
    unless there are too many, in which case a shuffled hash join is used.
    """
    digests = normalize_documents(docs).mapInArrow(
        _digest_documents, "doc_id BIGINT, digests ARRAY<BINARY>"
    )
    is_full_text = col("part") == 0
    return (
        digests.select("doc_id", posexplode("digests").alias("part", "digest"))
        .join(
            prepare_hash_join_side(
                licence_digests(known_licences), _MAX_BROADCAST_DIGESTS
            ),
            "digest",
            "left",
        )
        .filter(is_full_text | col("licence").isNotNull())
        .groupBy("doc_id")
        .agg(
            lower(F.hex(F.max(when(is_full_text, col("digest"))))).alias("digest"),
            F.max(when(is_full_text, col("licence"))).alias("licence"),
            sort_array(collect_set("licence")).alias("notices"),
        )
    )


def licence_digests(known_licences: DataFrame) -> DataFrame:
    """Hash ``(licence, text)`` rows into ``(digest, licence)``, deduplicated by digest."""

    def compute_digests(batches: Batches) -> Batches:
        for batch in batches:
            canonical_forms = [
                "".join(canonicalize_lines(text)) for text in batch["text"].to_pylist()
            ]
            digests = pa.array(
                [_digest(form) if form else None for form in canonical_forms],
                pa.binary(),
            )
            yield pa.record_batch({"digest": digests, "licence": batch["licence"]})

    texts_df = known_licences.select(
        col("licence").cast("string"), sanitized_text().alias("text")
    )
    digests_df = texts_df.mapInArrow(
        compute_digests, "digest BINARY, licence STRING"
    ).dropna()
    return digests_df.groupBy("digest").agg(F.min("licence").alias("licence"))


def canonicalize_lines(text: str) -> list[str]:
    """Return each line's canonical letters and digits, which concatenate to the canonical text."""
    lines, after_copyright = [], False
    for line in (
        unicodedata.normalize("NFKC", text)
        .casefold()
        .replace("&", " and ")
        .splitlines()
    ):
        line = line.lstrip(_COMMENT_MARKS)
        is_copyright = bool(_COPYRIGHT_LINE.match(line))
        marker = _LIST_MARKER.match(line)
        words = _WORD.findall(line, marker.end() if marker else 0)
        canonical = "".join(map(SPELLINGS.get, words, words))
        lines.append(
            ""
            if is_copyright or (after_copyright and canonical == _RIGHTS_RESERVED)
            else canonical
        )
        after_copyright = is_copyright
    return lines


def _digest(form: str) -> bytes:
    """Return the SHA-256 digest of a canonical text.

    Equivalent phrases are replaced here rather than per line because they can span a line break.
    """
    return sha256(form.replace("copyrightowner", "copyrightholder").encode()).digest()


def _digest_documents(batches: Batches) -> Batches:
    """Compute each document's distinct digests: full text first, then paragraphs and lines."""

    def compute_digests(text: str) -> list[bytes]:
        lines = canonicalize_lines(text)
        paragraphs = ("".join(group) for _, group in groupby(lines, bool))
        return list(map(_digest, dict.fromkeys(["".join(lines), *paragraphs, *lines])))

    for batch in split_text_batches(batches):
        digests = pa.array(
            map(compute_digests, batch["text"].to_pylist()), pa.list_(pa.binary())
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "digests": digests})
