"""Small synthetic corpora with known data quality issues."""

import random
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import assert_rows_equal

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    count row rank start stop key spans hash line keep kept counts fingerprint n_words n_tokens
    digest bucket pool cluster dotted.name
""".split()

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "Ten",
    "sur",
    "é",
    "ß",
    "語",
    "on",
    "prax",
    "u",
    "🙂",
    "Éd",
    "ri",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of one to four syllables, including non-ASCII characters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> Rows:
    """Build rows with null, empty, long, duplicate, overlapping and periodic texts.

    The ids include null, duplicate and boundary values.
    """
    passage = generate_text(1, 60)
    footer = generate_text(2, 9)
    original = generate_text(3, 150)
    edited = original.split()
    edited[70] = "changed"
    rows = [
        (0, None),
        (1, ""),
        (2, " \t\r\n\v\f"),
        (3, "one"),
        (4, "no break here\x1c\x00 \x7f"),
        (5, original),
        (6, original),
        (7, " ".join(edited)),
        (8, original.upper()),
        (9, original.replace(" ", " \t")),
        (10, "a" * 9000),
        (11, "tick tock " * 2500),
        (12, f"{passage}\n{generate_text(4, 40)}\n{passage}\n"),
        (13, f"{generate_text(5, 30_000)} {passage}"),
        (14, generate_text(6, 80)),
        (14, generate_text(6, 80)),
        (15, generate_text(7, 80)),
        (15, generate_text(8, 80)),
        (15, None),
        (None, generate_text(7, 80)),
        (-(2**63), f"{generate_text(9, 20)} {passage}"),
        (2**63 - 1, f"{passage} {generate_text(10, 20)}"),
    ]
    overlapping_texts = [
        f"{generate_text(n, 55)}\n{footer}\r\n\n{passage} {generate_text(-n, 5)}"
        for n in range(100, 125)
    ]
    return rows + list(enumerate(overlapping_texts, 100))


def deduplicate_by_id(rows: Rows) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null id, ordered by id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def create_corpus_df(
    spark: SparkSession, rows: Rows, add_conflicting_columns: bool = True
) -> DataFrame:
    """Create a multi-partition DataFrame, optionally with columns that collide with internal names."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = [
        lit(f"own {name}").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if add_conflicting_columns
    ]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def load_texts(data_dir: str, table: str = "documents") -> dict[int, str]:
    """Read a Parquet table and return its texts, deduplicated and keyed by id."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return deduplicate_by_id(
        list(zip(arrow_table.column(0).to_pylist(), arrow_table["text"].to_pylist()))
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as a DuckDB query over the corpus tables."""
    with duckdb.connect() as connection:
        for name in "documents", "benchmark":
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open ``(start, stop)`` spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    stops = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return list(zip(starts, stops))


def hex_digest(content: bytes) -> str:
    return sha256(content).hexdigest()
