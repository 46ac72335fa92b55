"""Tests that packing follows the sum-of-squares rule, wastes little space and preserves all tokens."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from crossfoot.llm.packing import pack_documents, pack_sum_of_squares
from tests.llm.corpus import (
    documents,
    library_ids,
    odd_rows,
    sort_rows,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

END, CAPACITY = 0, 256


def pack(docs, **options):
    return pack_documents(docs, get_tokenizer_path(), END, CAPACITY, **options)


@pytest.mark.parametrize("frugal", [False, True])
def test_each_placement_minimizes_sum_of_squares(frugal):
    capacity = 20
    lengths = np.random.default_rng(1).integers(1, 21, 400)
    used_capacity = Counter()

    def compute_placement_cost(sequence_id: int, length: int) -> int:
        size_counts = Counter((used_capacity + Counter({sequence_id: length})).values())
        return sum(count**2 for size, count in size_counts.items() if size < capacity)

    for length, sequence_id, offset in zip(
        lengths, *pack_sum_of_squares(lengths, capacity, frugal)
    ):
        candidates = [
            candidate
            for candidate, size in used_capacity.items()
            if size + length <= capacity
        ]
        if not (frugal and candidates):
            candidates.append(len(used_capacity))
        assert sequence_id in candidates and offset == used_capacity[sequence_id]
        assert compute_placement_cost(sequence_id, length) == min(
            compute_placement_cost(c, length) for c in candidates
        )
        used_capacity[sequence_id] += length


def test_sequences_contain_each_token_once_and_are_nearly_full():
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, int(rng.expovariate(1 / 50)))) for n in range(900)
    ] + odd_rows()
    rows += [(1000 + n, "a " * n) for n in (CAPACITY - 2, CAPACITY - 1, CAPACITY)]
    expected = []
    for doc_id, text in rows:
        token_ids = library_ids(text) + [END]
        for piece_index, start in enumerate(range(0, len(token_ids), CAPACITY)):
            expected.append(
                (doc_id, piece_index, start, token_ids[start : start + CAPACITY])
            )

    packing = pack(
        with_conflicting_columns(documents(rows), "piece length ids turn group"),
        group_pieces=800,
    )
    sequences = dict(collect_sorted_rows(packing.sequences(), "sequence_id", "ids"))
    placements = packing.pieces.join(packing.placements, "piece_id").collect()
    assert expected and sort_rows(expected) == sort_rows(
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in placements
    )
    sizes = [*map(len, sequences.values())]
    assert max(sizes) == CAPACITY and sum(sizes) == sum(p.length for p in placements)
    assert len(sizes) <= sum(sizes) / CAPACITY + 10


def test_packing_with_ties_is_independent_of_partitioning():
    def collect_layout(docs):
        return collect_sorted_rows(
            pack(docs, group_pieces=30).sequences(), "sequence_id", "doc_ids", "lengths"
        )

    docs = documents((n, "a " * (50 + 40 * (n % 3))) for n in range(80))
    assert collect_layout(docs) == collect_layout(docs.repartition(5))


def test_empty_input_produces_no_sequences():
    assert pack(documents([])).sequences().isEmpty()
