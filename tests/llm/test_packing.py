"""Test sequence packing invariants and compare best-fit placement with a brute-force search."""

import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from leadloom.llm import queries
from leadloom.llm.packing import best_fit, pack_documents
from leadloom.llm.presets import load_word_vocabulary
from tests.helpers import assert_rows_equal

SCHEMA = "doc_id BIGINT, n_tokens INT, source STRING, cluster BIGINT"


def assert_valid_packing(
    chunks: list, documents: dict[int, tuple], capacity: int
) -> int:
    """Validate chunks against each document's ``(n_tokens, source, cluster)``; return the bin count."""
    assert sorted(chunk[:3] for chunk in chunks) == [
        (doc_id, start, min(capacity, documents[doc_id][0] - start))
        for doc_id in sorted(documents)
        for start in range(0, documents[doc_id][0], capacity)
    ]
    bin_sizes, labels = defaultdict(int), []
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
        assert chunk.bin_offset == bin_sizes[chunk.bin_id]
        bin_sizes[chunk.bin_id] += chunk.n_tokens
        doc_labels = enumerate(documents[chunk.doc_id][1:])
        labels += [
            (chunk.bin_id, kind, label)
            for kind, label in doc_labels
            if label is not None
        ]
    assert max(bin_sizes.values()) <= capacity and len(labels) == len(set(labels))
    return len(bin_sizes)


@given(
    st.lists(
        st.tuples(st.integers(1, 20), *[st.sampled_from([0, 1, 2, 4, 1 << 70])] * 2)
    )
)
def test_best_fit_selects_fullest_compatible_bin(items):
    bins = []
    for item, placement in zip(items, best_fit(items, 20), strict=True):
        bin_sizes = [sum(other[0] for other in bin_items) for bin_items in bins]
        candidates = [
            (-bin_sizes[bin_id], bin_id)
            for bin_id, bin_items in enumerate(bins)
            if bin_sizes[bin_id] + item[0] <= 20
            and not any(other[1] & item[1] or other[2] & item[2] for other in bin_items)
        ]
        neg_offset, bin_id = min(candidates, default=(0, len(bins)))
        assert placement == (bin_id, -neg_offset)
        if not candidates:
            bins.append([])
        bins[bin_id].append(item)


def test_distributes_hot_source_with_high_bin_utilization(spark):
    rng = random.Random(1)
    sources = ["hot"] * 10 + [*"abcdefghijklmnopqrs", None]
    documents = {
        n: (rng.randint(1, 230), rng.choice(sources), n // 3) for n in range(1500)
    }
    lengths = spark.createDataFrame(
        [(doc_id, *doc) for doc_id, doc in documents.items()], SCHEMA
    )
    chunks = pack_documents(lengths, 100, pool_size=1000).collect()
    n_bins = assert_valid_packing(chunks, documents, 100)
    assert sum(doc[0] for doc in documents.values()) > 0.97 * 100 * n_bins
    assert_rows_equal(
        pack_documents(lengths.repartition(5), 100, pool_size=1000), chunks
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 4, "a", 7),
        (1, 4, "a", 7),
        (2, 1, "b", 8),
        (2, 4, "b", 7),
        (3, 2, None, None),
    ]
    rows += [(4, 0, "a", 1), (5, None, "a", 1), (6, -3, "a", 1), (None, 5, "a", 1)]
    lengths = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"start": lit(9), "pool": lit(9)}
    )
    assert_rows_equal(
        pack_documents(lengths, 10), [(1, 0, 4, 0, 0), (2, 0, 4, 1, 0), (3, 0, 2, 0, 4)]
    )
    packed_without_clusters = pack_documents(lengths, 10, cluster=None)
    assert_rows_equal(
        packed_without_clusters, [(1, 0, 4, 0, 0), (2, 0, 4, 0, 4), (3, 0, 2, 0, 8)]
    )
    assert pack_documents(lengths.limit(0)).collect() == []


def test_report_is_valid_packing(spark, small):
    encode = load_word_vocabulary().load().encode
    documents = {
        row.doc_id: (
            len(encode(row.text, add_special_tokens=False)) + 1,
            row.source,
            row.text,
        )
        for row in queries.read_table(spark, small).collect()
    }
    assert_valid_packing(
        queries.sequence_packing(spark, small).collect(), documents, 2048
    )
