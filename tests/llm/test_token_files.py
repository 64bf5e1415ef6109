"""Test that token files round-trip the exact tokenizer output for each full document."""

import os
import zlib
from dataclasses import replace

import numpy as np
import pytest

from leadloom.llm import queries
from leadloom.llm.presets import load_word_vocabulary
from leadloom.llm.token_files import read_token_files, write_token_files
from leadloom.llm.tokenizer import Vocabulary
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    deduplicate_by_id,
    load_texts,
)


def load_byte_vocabulary(end_id: int) -> Vocabulary:
    return Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id
    )


def encode_rows(
    texts: dict[int, str], vocabulary: Vocabulary
) -> list[tuple[int, int, int, bytes]]:
    tokenizer, rows, offset = vocabulary.load(), [], 0
    for doc_id, text in texts.items():
        token_ids = [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
        rows.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)
    return rows


@pytest.mark.parametrize("id_type", ["<u2", "<u4"])
def test_round_trip(spark, tmp_path, id_type):
    vocabulary = (
        load_word_vocabulary() if id_type == "<u2" else load_byte_vocabulary(70_000)
    )
    rows = [
        *make_edge_case_rows(),
        (20, "ΟΔΟΣ e ́ it 's x<|endoftext|>y\u0085z İ. é., it's. 't! ÿ?! a.b,"),
    ]
    output_dir = tmp_path / "with space"
    manifest = write_token_files(
        create_corpus_df(spark, rows), str(output_dir), vocabulary, shard_documents=8
    )
    expected = encode_rows(deduplicate_by_id(rows), vocabulary)
    assert_rows_equal(read_token_files(spark, str(output_dir)), expected)

    files = sorted(output_dir.glob("*.tokens"))
    token_ids = np.concatenate([np.memmap(file, id_type, "r") for file in files])
    assert token_ids.astype("<u4").tobytes() == b"".join(row[3] for row in expected)
    shards = manifest.orderBy("name").collect()
    assert len(shards) == len(files) > 4
    for shard in shards:
        offsets = np.fromfile(output_dir / f"{shard.name}.offsets", "<u8")
        shard_rows = expected[shard.doc_base : shard.doc_base + shard.n_docs]
        assert (shard.token_base + offsets[:-1]).tolist() == [
            row[1] for row in shard_rows
        ]


def test_empty_corpus_writes_empty_manifest_and_rejects_overwrite(spark, tmp_path):
    assert write_token_files(
        create_corpus_df(spark, []), str(tmp_path), load_word_vocabulary()
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            create_corpus_df(spark, []), str(tmp_path), load_word_vocabulary()
        )


def test_by_word_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        replace(load_byte_vocabulary(0), by_word=True).load()


def test_report_matches_tokenizer_output(spark, small):
    expected = encode_rows(load_texts(small), load_word_vocabulary())
    assert_rows_equal(
        queries.token_files(spark, small),
        [(*r[:3], zlib.crc32(r[3])) for r in expected],
    )
