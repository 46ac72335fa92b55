"""Pack documents into training sequences using sum-of-squares bin packing.

The algorithm is from Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006. It
keeps sequences open with varied remaining capacities, so a later piece is likely to fill one
exactly. If too few small pieces follow, those sequences stay underfilled. A second run therefore
opens a sequence only when no open one has room, and the result with fewer sequences is used.

Packing uses only lengths; token ids are stored once and shuffled only to assemble the sequences.
Pieces are sorted by length and assigned round-robin to groups of bounded size, which have the
same length distribution and are packed in parallel.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.llm.batches import (
    to_list_array,
    flatten_list_array,
    concat_ranges,
    sanitize_text,
    write_wide_stage,
)
from crossfoot.llm.tokenizing import make_batch_encoder
from crossfoot.operators.numbering import add_row_numbers

PIECES_PER_GROUP = 100_000


@dataclass(frozen=True)
class PackingResult:
    """Two DataFrames with one row per piece and the join key `piece_id`.

    `pieces` has `doc_id`, `piece` (zero-based index), `start` (token offset in the document),
    `length` and `ids`. `placements` has `sequence_id` and `offset` (token offset in the sequence).
    """

    pieces: DataFrame
    placements: DataFrame

    def sequences(self) -> DataFrame:
        """Return each `sequence_id` with its `ids` and its pieces' ordered `doc_ids` and `lengths`."""
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        )
        return (
            self.pieces.join(self.placements, "piece_id")
            .groupBy("sequence_id")
            .agg(sorted_pieces.alias("contents"))
            .select(
                "sequence_id",
                F.flatten("contents.ids").alias("ids"),
                F.col("contents.doc_id").alias("doc_ids"),
                F.col("contents.length").alias("lengths"),
            )
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    group_pieces: int = PIECES_PER_GROUP,
) -> PackingResult:
    """Tokenize each text, append `end_id`, and pack into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full pieces plus a remainder. A null or
    empty text yields just `end_id`. Ties in length are broken by `doc_id`, so the result is
    independent of partitioning. Duplicate rows and rows with null ids are all packed, other
    columns are ignored, and empty input yields no pieces.
    """
    pieces = _split_into_pieces(docs, tokenizer_path, end_id, capacity)
    pieces = write_wide_stage(
        pieces.withColumn("piece_id", F.monotonically_increasing_id())
    )
    num_groups = max(1, math.ceil(pieces.count() / group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("turn")
        lengths = group["length"].to_numpy()
        results = [
            pack_sum_of_squares(lengths, capacity, prefer_open)
            for prefer_open in (False, True)
        ]
        local_ids, offsets = min(results, key=lambda result: result[0].max())
        global_ids = local_ids * num_groups + group["group"].to_numpy()
        return pa.table(
            {
                "piece_id": group["piece_id"],
                "sequence_id": global_ids,
                "offset": offsets,
            }
        )

    piece_lengths = pieces.select("piece_id", "doc_id", "piece", "length")
    placements = (
        add_row_numbers(piece_lengths, [F.desc("length"), "doc_id", "piece"], "turn")
        .select(
            "piece_id", "length", "turn", (F.col("turn") % num_groups).alias("group")
        )
        .groupBy("group")
        .applyInArrow(pack_group, "piece_id long, sequence_id long, offset long")
    )
    return PackingResult(pieces, placements)


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, prefer_open: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in order and return the sequence id and offset of each.

    A sequence's gap is its remaining capacity. Each placement minimizes the sum of squared
    sequence counts per gap size, with ties going to the tightest fit. If `prefer_open` is set, a
    new sequence is opened only when the piece fits in no open one.
    """
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    # Change in the sum of squares from removing or adding a sequence with a given gap.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity], add_cost[0] = 4 * len(lengths) if prefer_open else 0, 0
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    num_sequences = 0
    for piece_index, length in enumerate(lengths.tolist()):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        old_gap = new_gap + length
        if old_gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[old_gap].pop()
        sequences_by_gap[new_gap].append(sequence_id)
        for gap in (old_gap, new_gap):
            if 0 < gap < capacity:
                count = len(sequences_by_gap[gap])
                remove_cost[gap] = 1 - 2 * count if count else np.inf
                add_cost[gap] = 1 + 2 * count
        sequence_ids[piece_index], offsets[piece_index] = (
            sequence_id,
            capacity - old_gap,
        )
    return sequence_ids, offsets


def _split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    encode = make_batch_encoder(docs.sparkSession, tokenizer_path, end_id)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_lists in encode(batches):
            token_ids, doc_offsets = flatten_list_array(token_lists)
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            row_indices = np.arange(len(batch)).repeat(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            piece_offsets = np.append(
                doc_offsets[row_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_list_array(token_ids, piece_offsets),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    return texts.mapInArrow(
        encode_and_split,
        "doc_id long, piece int, start long, length long, ids array<int>",
    )
