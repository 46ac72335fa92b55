"""Tests that token files round-trip the reference tokenizer's IDs and support selective reads."""

from __future__ import annotations

import random
from itertools import accumulate
from pathlib import Path
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossfoot.llm.token_files import TokenFileLayout, write_token_files
from crossfoot.llm.tokenizing import Encoder
from crossfoot.session import scoped_settings
from tests.llm.corpus import (
    documents,
    library_ids,
    odd_rows,
    sort_rows,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

EOS_TOKEN_ID = 2
TEXT_FRAGMENTS = [*" \t\n\x0b\x1c\x85\xa0\u0301'Σςİ漢eßéй1.,!)…", "'s", "The"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|EndOfText|>", "<|"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        (doc_id, generate_text(rng, rng.randint(0, 300)))
        for doc_id in rng.sample(range(900), 300)
    ]


@pytest.fixture(scope="module")
def files(spark, rows, tmp_path_factory):
    docs = with_conflicting_columns(
        documents(rows + odd_rows()), "ids part start origin"
    )
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return write_token_files(
            docs,
            output_dir,
            get_tokenizer_path(),
            EOS_TOKEN_ID,
            metadata=["lang", "ids"],
        )


def test_uppercase_with_combining_accents_matches_reference_tokenizer():
    encoder = Encoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    accents = [*map(chr, range(0x300, 0x370)), "\u1dca\u030c"]
    texts = [f"{letter}{accent}an." for letter in ascii_uppercase for accent in accents]
    token_ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        *map(library_ids, texts)
    ]


@pytest.mark.parametrize(
    ("name", "is_wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_preserves_token_ids(name, is_wordwise):
    encoder = Encoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), max_words=40
    )
    assert encoder.is_wordwise == is_wordwise
    edge_case_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map(
        "".join
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(edge_case_texts | st.text(), min_size=1, max_size=4))
    def assert_matches_reference(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(token_ids, offsets[1:-1])]
        assert actual == [library_ids(text, name) for text in texts]

    assert_matches_reference()


def test_round_trip_is_lossless_ordered_and_contiguous(files, rows):
    actual = files.documents().toArrow()
    expected = sort_rows(
        (doc_id, library_ids(text) + [EOS_TOKEN_ID])
        for doc_id, text in rows + odd_rows()
    )
    assert collect_sorted_rows(actual, "doc_id", "ids") == expected
    starts, doc_ids, token_counts = zip(
        *collect_sorted_rows(actual, "start", "doc_id", "n_tokens")
    )
    assert [*doc_ids] == [doc_id for doc_id, _ in expected]
    assert [*starts, sum(len(token_ids) for _, token_ids in expected)] == [
        0,
        *accumulate(token_counts),
    ]
    assert actual["metadata"][0].as_py() == {"lang": None, "ids": "mine"}


def test_token_range_matches_stream_slice(files):
    stream = [
        token
        for _, token_ids in collect_sorted_rows(files.documents(), "start", "ids")
        for token in token_ids
    ]
    for start, stop in [(0, 1), (5_000, 40_000), (len(stream) - 3, 10**9), (7, 7)]:
        chunks = collect_sorted_rows(files.token_range(start, stop), "start", "ids")
        assert [token for _, token_ids in chunks for token in token_ids] == stream[
            start:stop
        ]


def test_reads_use_predicate_pushdown_and_column_pruning(files):
    plan = get_physical_plan(
        files.documents().filter("doc_id = 7").select("start", "metadata.lang")
    )
    assert "EqualTo(doc_id,7)" in plan and "ids" not in plan


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_matches_config(rows, tmp_path, encoding, stored_as):
    layout = TokenFileLayout(
        encoding, row_group_bytes=30_000, page_bytes=8_000, page_rows=16
    )
    files = write_token_files(
        documents(rows),
        str(tmp_path),
        get_tokenizer_path(),
        EOS_TOKEN_ID,
        layout=layout,
    )
    footers = [
        pq.read_metadata(path) for path in (tmp_path / "tokens").glob("*.parquet")
    ]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    assert (
        len(row_groups) > len(footers)
        and max(g.total_byte_size for g in row_groups) < 60_000
    )
    doc_id_column = row_groups[0].column(0)
    token_column = row_groups[0].column(row_groups[0].num_columns - 1)
    assert (
        stored_as in token_column.encodings
        and "DELTA_BINARY_PACKED" in doc_id_column.encodings
    )
    assert doc_id_column.has_column_index and token_column.has_offset_index
    expected = sorted(
        (doc_id, library_ids(text) + [EOS_TOKEN_ID]) for doc_id, text in rows
    )
    assert collect_sorted_rows(files.documents(), "doc_id", "ids") == expected


def test_empty_input_produces_empty_corpus(tmp_path):
    files = write_token_files(
        documents([]), str(tmp_path), get_tokenizer_path(), EOS_TOKEN_ID
    )
    assert files.documents().isEmpty() and files.token_range(0, 5).isEmpty()
