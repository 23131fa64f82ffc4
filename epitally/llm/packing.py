"""Pack document pieces into sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with g free tokens. Each piece is placed to minimize the
sum of N(g)². This keeps a variety of gap sizes available, so later pieces tend to fit exactly.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from epitally.llm.corpus import rows_of, store
from epitally.session import Batches, map_batches

SEQUENCE_TOKENS = 2048
# Target number of pieces per group. Groups are packed independently, in parallel.
PIECES_PER_GROUP = 20_000


class SumOfSquaresPacker:
    """Online bin packer whose memory use grows only with the number of open sequences.

    Opening a new sequence is always an option until there are `n_needed`, the lower bound for
    holding all pieces. After that, one is opened only when a piece fits in no open sequence.
    """

    def __init__(self, capacity: int, n_needed: int):
        self._capacity = capacity
        self._n_needed = n_needed
        self._n_sequences = 0
        self._with_gap: dict[int, list[int]] = defaultdict(list)
        self._counts = np.zeros(capacity, np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece of `length` tokens and return its 0-based sequence index and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit {self._capacity}"
            )
        gap = self._best_gap(length)
        if gap == self._capacity:
            sequence, self._n_sequences = self._n_sequences, self._n_sequences + 1
        else:
            sequence = self._with_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._with_gap[gap - length].append(sequence)
            self._counts[gap - length] += 1
        return sequence, self._capacity - gap

    def _best_gap(self, length: int) -> int:
        """Return the gap that minimizes the sum of squares, breaking ties by tightest fit."""
        remainders = self._counts[length:].nonzero()[0]
        if not len(remainders):
            return self._capacity
        costs = (
            2 * (self._counts[remainders] - self._counts[remainders + length])
            + 1
            + (remainders > 0)
        )
        best = costs.argmin()
        new_sequence_cost = 2 * self._counts[self._capacity - length] + 1
        if self._n_sequences < self._n_needed and new_sequence_cost < costs[best]:
            return self._capacity
        return int(remainders[best]) + length


def pack_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `pieces(doc_id, piece, length, ...)`.

    Lengths must be from 1 to `capacity`, as produced by `token_pieces`. Pieces are hashed into
    groups and packed longest first, with ties broken by id, so the result is independent of
    partitioning. Rows with null or duplicate ids are packed too, and empty input returns an empty
    result. Existing `sequence_id` and `offset` columns are replaced; all others are preserved.
    """
    pieces, n_pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    n_groups = max(1, math.ceil(n_pieces / group_pieces))

    def pack_partition(batches: Batches) -> Batches:
        packer, current_group = None, None
        for batch in batches:
            assignments = []
            for group, n_needed, length in rows_of(batch.drop_columns("row")):
                if group != current_group:
                    packer = SumOfSquaresPacker(capacity, n_needed)
                    current_group = group
                sequence, offset = packer.place(length)
                assignments.append((sequence * n_groups + group, offset))
            sequence_ids, offsets = zip(*assignments)
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
            )

    group = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(n_groups)).alias(
        "group"
    )
    n_needed = F.ceil(F.sum("length").over(Window.partitionBy("group")) / capacity)
    ordered = (
        pieces.select(group, "length", F.struct("*").alias("row"))
        .select("group", n_needed.alias("n_needed"), "length", "row")
        .sortWithinPartitions("group", F.desc("length"), "row.doc_id", "row.piece")
    )
    schema = StructType([ordered.schema["row"]]).add("sequence_id", LongType())
    packed = map_batches(ordered, pack_partition, schema.add("offset", LongType()))
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build `(sequence_id, ids, doc_ids, offsets)` from packed pieces that have an `ids` column.

    The offsets mark document boundaries for attention masking. Sequences are not padded.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
