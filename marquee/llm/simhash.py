"""SimHash near-duplicate detection.

Texts that share most of their word shingles get 64-bit fingerprints with a small Hamming distance
(Charikar, 2002). Fingerprints are deduplicated first, so exact duplicates add no further cost, and
:mod:`~marquee.llm.gray_index` links the distinct ones. Texts are never shuffled to find the groups.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import parts
from marquee.llm.gray_index import find_spanning_edges
from marquee.llm.workers import map_blocks
from marquee.plans.components import with_roots
from marquee.plans.keyed import broadcast_if_small, lookup_join
from marquee.plans.workspace import materialize, materialize_with_count

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its ``key``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, with no false
    negatives. ``component_id`` is the smallest key in the connected component.

    Null texts and texts with no words get fingerprint 0 and are linked normally. Texts are processed
    without truncation. Duplicate rows are preserved and share a component. Rows with null keys are
    assigned a component as usual; a component with only null keys has a null id. Other columns are
    ignored, and empty input produces empty output.
    """
    fingerprints = docs.select(
        F.col(key).alias("key"), fingerprint(docs, text, shingle_words).alias("node")
    )
    grouped = _with_component_min(materialize(fingerprints), "key", max_distance)
    return grouped.select("key", "node", "smallest").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` to one row per :func:`near_duplicates` component, preserving all columns.

    The row with the smallest key is kept, with nulls ordered last. On a tie, exactly one row is kept.
    """
    # Include the text hash to distinguish rows with null or duplicate keys.
    identity = F.struct(
        F.col(key).isNull().alias("keyless"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("text_hash"),
    ).alias("identity")
    fingerprints = materialize(
        docs.select(identity, fingerprint(docs, text, shingle_words).alias("node"))
    )
    row_counts = fingerprints.groupBy("identity", "node").agg(
        F.count("*").alias("n_rows")
    )
    grouped = _with_component_min(row_counts, "identity", max_distance)
    grouped = grouped.withColumn("stays", F.col("identity") == F.col("smallest"))
    duplicates, n_duplicates = materialize_with_count(
        grouped.filter(~F.col("stays") | (F.col("n_rows") > 1)).select(
            "identity", "stays"
        )
    )

    rows = docs.select(identity, F.struct("*").alias("row"))
    deduplicated = lookup_join(
        rows, broadcast_if_small(duplicates, n_duplicates), ["identity"], "left_anti"
    )
    ties = duplicates.filter("stays")
    if not ties.isEmpty():
        tied_rows = lookup_join(
            rows, broadcast_if_small(ties, n_duplicates), ["identity"], "left_semi"
        )
        deduplicated = deduplicated.union(
            tied_rows.groupBy("identity").agg(
                F.min_by("row", F.xxhash64(F.to_json("row")))
            )
        )
    return deduplicated.select("row.*")


def fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 4) -> Column:
    """Compute the SimHash of each text in ``docs`` as a signed 64-bit integer.

    Words are split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in
    the XXH64 hashes of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    return map_blocks(
        docs, text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def _with_component_min(
    fingerprints: DataFrame, value_col: str, max_distance: int
) -> DataFrame:
    """Add ``smallest``, the minimum of ``value_col`` per connected component of the fingerprints in ``node``."""
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(value_col).alias("smallest"))
    )
    node_roots = materialize(
        with_roots(nodes, find_spanning_edges(nodes.select("node"), max_distance))
    )
    components = node_roots.groupBy("root").agg(F.min("smallest").alias("smallest"))
    return lookup_join(
        fingerprints,
        lookup_join(node_roots.drop("smallest"), components, ["root"]).drop("root"),
        ["node"],
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    segments, text_bounds = parts(texts)
    segments = segments.to_pylist()
    # Per-bit majority vote: +1 for each hash with the bit set, -1 for each without.
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for text_votes, (start, end) in zip(bit_votes, pairwise(text_bounds)):
        for hashes in _iter_shingle_hashes(segments[start:end], shingle_words):
            set_bit_counts = (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            text_votes += 2 * set_bit_counts.astype(np.int64) - len(hashes)
    return pa.array(np.packbits(bit_votes > 0).view("<i8"))


def _iter_shingle_hashes(
    segments: list[bytes], shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield the shingle hashes of one text in batches of bounded size."""
    words, n_shingles = [], 0
    for segment in segments:
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + segment.lower().split()
        )
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_words))),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            n_shingles += len(batch)
            yield batch
    if words and not n_shingles:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), _SEED)], "<u8")
