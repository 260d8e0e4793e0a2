"""Pack documents into full training sequences with balanced compute cost.

With attention restricted to each document piece, a piece of ``n`` tokens costs ``linear * n + quadratic * n**2``.
Pieces are assigned, longest first, to the lowest-cost sequence with enough free space (Graham's LPT
scheduling rule, "Bounds on multiprocessing timing anomalies", 1969).

The algorithm is sequential, so the corpus is hash-partitioned into shards of a few thousand documents.
Each shard is a random sample of the corpus, so sequence costs are also similar across shards.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import blocks, lengths_to_bounds, from_ragged, find_run_bounds
from marquee.llm.bpe import Encoder
from marquee.llm.vocabulary import Vocabulary
from marquee.llm.workers import prepare_workers, to_utf8_bytes

_TASK_BYTES = 64 * 2**20
# Use several tasks per core so that few cores sit idle at the end of the stage.
_TASKS_PER_CORE = 16
_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, cost double, token_ids binary"


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece, in units of one token's pass through the linear layers.

    The defaults model a causal transformer of width 1024: ``2 * width * n**2`` operations for attention
    and ``24 * width**2 * n`` for the remaining layers.
    """

    linear: float = 1.0
    quadratic: float = 1 / (12 * 1024)

    def __call__[Tokens: (int, np.ndarray)](self, n_tokens: Tokens) -> Tokens | float:
        return self.linear * n_tokens + self.quadratic * n_tokens**2


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    shard_bytes: int = 8 * 2**20,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise ``docs``, append ``end_id`` to each, and pack them into sequences of ``capacity`` tokens.

    Returns one row per piece: ``key_col``; its ``start`` and ``length`` within the document's ``doc_tokens``;
    its ``sequence_id`` and ``offset`` in that sequence; its ``cost``; and its ``token_ids``
    (see :mod:`~marquee.llm.bpe`). Every token belongs to exactly one piece. A document is split only if it fits
    in no sequence. Each shard holds about ``shard_bytes`` of text and needs less than one sequence of padding.

    Null or empty text produces only ``end_id``. Duplicate rows and rows with a null key are packed
    normally, and other columns are ignored. Ties are broken by a hash of key and text, so the result is
    independent of input partitioning and task retries are deterministic.
    Sequence ids are unique but not consecutive. Empty input produces no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = docs.sparkSession
    prepare_workers(spark)
    text_df = docs.select(
        F.col(key_col).alias("key"), to_utf8_bytes(docs, text_col).alias("text")
    )
    total_bytes = text_df.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)
    n_tasks = max(
        math.ceil(total_bytes / _TASK_BYTES),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    sharded_df = (
        text_df.withColumn("place", F.xxhash64("key", "text"))
        .withColumn("shard", F.pmod("place", F.lit(n_shards)).cast("int"))
        .repartitionById(min(n_tasks, n_shards), "shard")
        .sortWithinPartitions("shard", "place", "key")
    )
    encoder = spark.sparkContext.broadcast(Encoder(vocabulary))

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, token_blocks in groupby(
            _tokenise_batches(batches, encoder.value, end_id), itemgetter(0)
        ):
            first_sequence_id = shard << 32
            for keys, token_ids, lengths in _concat_into_pools(
                token_blocks, max_tokens=shard_bytes
            ):
                yield _pack_pool(
                    keys, token_ids, lengths, first_sequence_id, capacity, cost
                )
                first_sequence_id += math.ceil(len(token_ids) / capacity)

    schema = f"key {text_df.schema['key'].dataType.simpleString()}, {_PIECE_SCHEMA}"
    return sharded_df.mapInArrow(pack_shards, schema).withColumnRenamed("key", key_col)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces from :func:`pack` into ``sequence_id``, ``token_ids``, ``piece_lengths`` and ``cost``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        sorted_pieces["length"].alias("piece_lengths"),
        F.sum("cost").alias("cost"),
    )


def assign_to_sequences(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> list[tuple[int, int, int, int, int]]:
    """Assign documents to the fewest sequences, returning (document, start, length, sequence, offset) tuples.

    A document that fits in no sequence fills the one with the most free space, and its remainder is requeued.
    """
    pending = sorted((-length, doc, 0) for doc, length in enumerate(lengths))
    cost_heap = [
        (0.0, sequence, capacity)
        for sequence in range(math.ceil(sum(lengths) / capacity))
    ]
    # Sequences too full for the current piece stay in space_heap until a short enough piece comes up.
    space_heap, pieces = [], []
    while pending:
        neg_length, doc, start = heapq.heappop(pending)
        length = -neg_length
        required_space = min(length, capacity)
        while space_heap and -space_heap[0][0] >= required_space:
            heapq.heappush(cost_heap, heapq.heappop(space_heap)[1])
        while cost_heap and cost_heap[0][2] < required_space:
            too_full = heapq.heappop(cost_heap)
            heapq.heappush(space_heap, (-too_full[2], too_full))
        sequence_cost, sequence, free_space = (
            heapq.heappop(cost_heap) if cost_heap else heapq.heappop(space_heap)[1]
        )

        piece_length = min(length, free_space)
        pieces.append((doc, start, piece_length, sequence, capacity - free_space))
        if piece_length < free_space:
            heapq.heappush(
                cost_heap,
                (
                    sequence_cost + cost(piece_length),
                    sequence,
                    free_space - piece_length,
                ),
            )
        if piece_length < length:
            heapq.heappush(pending, (piece_length - length, doc, start + piece_length))
    return pieces


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple]:
    """Yield (shard, keys, token ids, token counts) for each block of documents. Blocks never span shards."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, end in pairwise(find_run_bounds(shards)):
            for texts in blocks(batch["text"][start:end]):
                token_ids, bounds = encoder.encode(texts)
                # Copy with take(), since a slice would keep the batch's texts in memory.
                keys = batch["key"].take(np.arange(start, start + len(texts)))
                yield int(shards[start]), keys, np.insert(
                    token_ids, bounds[1:], end_id
                ), np.diff(bounds) + 1
                start += len(texts)


def _concat_into_pools(
    token_blocks: Iterator[tuple], max_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Concatenate a shard's blocks into pools. A shard skewed by duplicate rows yields several pools."""
    for first_block in token_blocks:
        pool = [first_block]
        n_tokens = len(first_block[2])
        while n_tokens < max_tokens and (block := next(token_blocks, None)):
            pool.append(block)
            n_tokens += len(block[2])
        _, keys, token_ids, lengths = zip(*pool)
        yield pa.concat_arrays(keys), np.concatenate(token_ids), np.concatenate(lengths)


def _pack_pool(
    keys: pa.Array,
    token_ids: np.ndarray,
    lengths: np.ndarray,
    first_sequence_id: int,
    capacity: int,
    cost: AttentionCost,
) -> pa.RecordBatch:
    # Sorted by document and start, the pieces are contiguous slices of ``token_ids``.
    doc, start, length, sequence, offset = np.array(
        sorted(assign_to_sequences(lengths.tolist(), capacity, cost))
    ).T
    columns = {
        "key": keys.take(doc),
        "start": start,
        "length": length,
        "doc_tokens": lengths[doc],
        "sequence_id": first_sequence_id + sequence,
        "offset": offset,
        "cost": cost(length).astype(float),
        "token_ids": from_ragged(token_ids, lengths_to_bounds(length)).cast(
            pa.binary()
        ),
    }
    return pa.record_batch(columns)
