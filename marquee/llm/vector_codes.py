"""Compress vectors to one byte per subvector with product quantisation (Jégou, Douze and Schmid, 2011).

Components are converted to integers first and all later arithmetic is exact, so codebooks and codes are
deterministic across machines and partitionings. Training uses every vector without shuffling any: in each
iteration, a task emits only a partial sum and count per centroid. :mod:`~marquee.llm.hadamard` provides the
nearest-centroid search. In parameter and column names, a "part" is a subvector and an "entry" is a centroid.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.arrays import from_matrix, from_ragged, concat_ranges, to_ragged
from marquee.llm.hadamard import nearest_entries
from marquee.llm.workers import prepare_workers, with_struct_fields
from marquee.sources.files import create_text, read_text

# Wide enough to sum 64-bit integers over any realistic table without overflow.
_EXACT_SUM_TYPE = pa.decimal128(38, 0)
_MAX_INT64 = 2**63 - 1


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks, with one set of centroids per subspace."""

    entries: np.ndarray
    """Integer centroids with shape ``(n_parts, n_entries, width)``."""
    scale: int
    """Fixed-point scale: a component ``x`` is converted to ``floor(scale * x)``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new JSON file so that later jobs can decode stored codes and encode new vectors consistently."""
        state = {
            "scale": self.scale,
            "shape": self.entries.shape,
            "entries": self.entries.ravel().tolist(),
        }
        create_text(spark, path, json.dumps(state))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load the codebooks that :meth:`save` wrote to ``path``."""
        state = json.loads(read_text(spark, path))
        return cls(
            np.array(state["entries"], np.int64).reshape(state["shape"]), state["scale"]
        )

    def encode(self, df: DataFrame, vector: str = "embedding") -> DataFrame:
        """Add each vector's ``code`` and quantisation ``error``, dropping rows that :func:`train` would skip.

        The code holds the index of the nearest centroid for each subvector; ties go to the lower index. The
        error is the sum of squared distances to those centroids, or null if it overflows int64. Duplicate
        rows are kept. Existing ``code`` and ``error`` columns are replaced, and other columns pass through.
        Fails if a vector has more dimensions than the codebooks cover.
        """
        prepare_workers(df.sparkSession)

        @F.arrow_udf("code binary, error long")
        def encode_vectors(vectors: pa.Array) -> pa.Array:
            indexes, distances = self._assign(self._parts(vectors))
            codes = from_ragged(
                indexes.astype(np.uint8).ravel(),
                np.arange(len(vectors) + 1) * len(self.entries),
            )
            errors = _widen_for_sum(distances).sum(axis=1)
            overflows = errors > _MAX_INT64
            errors = pa.array(
                np.where(overflows, 0, errors).astype(np.int64), mask=overflows
            )
            return pa.StructArray.from_arrays(
                [codes.cast(pa.binary()), errors], ["code", "error"]
            )

        return with_struct_fields(
            df.filter(_is_usable(vector, self.scale)),
            encode_vectors(vector),
            "code",
            "error",
        )

    def decode(self, df: DataFrame, code: str = "code") -> DataFrame:
        """Add a ``decoded`` column with the vector reconstructed from each code, or null if the code is null."""
        prepare_workers(df.sparkSession)
        n_parts, _, width = self.entries.shape

        @F.arrow_udf("array<double>")
        def reconstruct_vectors(codes: pa.Array) -> pa.Array:
            indexes = to_ragged(codes.fill_null(bytes(n_parts)))[0].reshape(
                len(codes), n_parts
            )
            quantised = self.entries[np.arange(n_parts), indexes].reshape(
                len(codes), n_parts * width
            )
            return from_matrix((quantised + 0.5) / self.scale)

        return df.withColumn(
            "decoded", F.when(F.col(code).isNotNull(), reconstruct_vectors(code))
        )

    def refined(
        self, df: DataFrame, rounds: int = 1, vector: str = "embedding"
    ) -> "Codebooks":
        """Return the codebooks after ``rounds`` more iterations of :func:`train` on ``df``, which may be new data.

        This is a no-op if there are no valid vectors. Stored codes must still be decoded with the codebooks
        that produced them.
        """
        prepare_workers(df.sparkSession)
        codebooks = self
        valid_df = df.filter(_is_usable(vector, self.scale)).select(vector)
        for _ in range(rounds):
            codebooks = codebooks._moved(valid_df)
        return codebooks

    def usage(self, encoded_df: DataFrame, code: str = "code") -> DataFrame:
        """Count ``n_vectors`` per ``part`` and ``entry``, including zero counts. Null codes are ignored.

        Centroids that new vectors overuse or leave unused indicate that the codebooks should be refined.
        """
        n_parts, n_entries, _ = self.entries.shape
        indexes = (
            F.conv(F.hex(F.substring(code, part + 1, 1)), 16, 10).cast("int")
            for part in range(n_parts)
        )
        used = (
            encoded_df.select(F.posexplode(F.array(*indexes)).alias("part", "entry"))
            .groupBy("part", "entry")
            .count()
        )
        entry_ids = encoded_df.sparkSession.range(n_parts * n_entries)
        all_entries = entry_ids.selectExpr(
            f"int(id DIV {n_entries}) AS part", f"int(id % {n_entries}) AS entry"
        )
        counts = all_entries.join(used, all_entries.columns, "left")
        return counts.select("part", "entry", F.zeroifnull("count").alias("n_vectors"))

    def _moved(self, vectors: DataFrame) -> "Codebooks":
        """Update each centroid to the floored mean of its subvectors. Collects one row per centroid component."""
        partial_sums = vectors.mapInArrow(
            self._sums, "place long, total decimal(38, 0), n_parts long"
        )
        centroids = self.entries.copy()
        for flat_index, total, count in (
            partial_sums.groupBy("place").sum("total", "n_parts").collect()
        ):
            centroids.flat[flat_index] = int(total) // count
        return replace(self, entries=centroids)

    def _sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(self.entries.shape, object)
        counts = np.zeros_like(self.entries)
        for batch in batches:
            subvectors = _widen_for_sum(self._parts(batch.column(0)))
            assignments = np.arange(len(self.entries)), self._assign(subvectors)[0]
            subtotals = np.zeros(self.entries.shape, subvectors.dtype)
            np.add.at(subtotals, assignments, subvectors)
            np.add.at(counts, assignments, 1)
            totals += subtotals
        used_indexes = np.flatnonzero(counts)
        total = pa.array(totals.take(used_indexes).tolist(), _EXACT_SUM_TYPE)
        yield pa.record_batch(
            {
                "place": used_indexes,
                "total": total,
                "n_parts": counts.take(used_indexes),
            }
        )

    def _parts(self, vectors: pa.Array) -> np.ndarray:
        n_parts, _, width = self.entries.shape
        return _split_subvectors(vectors, n_parts, width, self.scale)

    def _assign(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid indexes and squared distances, both with shape ``(n_vectors, n_parts)``."""
        indexes, distances, _ = zip(
            *map(nearest_entries, subvectors.swapaxes(0, 1), self.entries)
        )
        return np.column_stack(indexes), np.column_stack(distances)


def train(
    df: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Codebooks:
    """Train a codebook for each of ``n_parts`` contiguous, equal-width subspaces on all vectors in ``df``.

    Centroids are initialised from the ``n_entries`` rows with the smallest keys, or from all rows if there
    are fewer; null keys sort last, and ties go to the smaller vector. Each k-means iteration assigns every
    subvector to its nearest centroid, then updates each centroid to the floored mean of its subvectors.
    Centroids with no assignments are left unchanged.

    Vectors are skipped if they are null or have a component that is null, non-finite or overflows int64
    when scaled. The rest, including empty vectors, are zero-padded to the maximum length, rounded up to a
    multiple of ``n_parts``. Rows are not deduplicated. An empty input produces codebooks with no centroids.
    """
    if not 1 <= n_entries <= 256 or n_parts < 1:
        raise ValueError(
            "a code needs at least one part, and from 1 to 256 entries for each"
        )
    valid_df = df.filter(_is_usable(vector, scale)).select(
        F.col(key).alias("key"), F.col(vector).alias("vector")
    )
    max_length = valid_df.agg(F.max(F.size("vector"))).first()[0] or 1
    seeds = [
        row.vector
        for row in valid_df.orderBy(F.asc_nulls_last("key"), "vector").take(n_entries)
    ]
    subvectors = _split_subvectors(
        pa.array(seeds, pa.list_(pa.float64())),
        n_parts,
        -(-max_length // n_parts),
        scale,
    )
    return Codebooks(subvectors.swapaxes(0, 1).copy(), scale).refined(
        df, rounds, vector
    )


def _is_usable(vector: str, scale: int) -> Column:
    return F.forall(
        vector, lambda x: F.abs(x.cast("double")) * scale < float(_MAX_INT64)
    )


def _split_subvectors(
    vectors: pa.Array, n_parts: int, width: int, scale: int
) -> np.ndarray:
    """Scale, floor and zero-pad the vectors into an integer array of shape ``(n_vectors, n_parts, width)``."""
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > n_parts * width:
        raise ValueError(
            f"the codebooks cover {n_parts * width} components, and a vector has {lengths.max()}"
        )
    subvectors = np.zeros((len(vectors), n_parts, width), np.int64)
    scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    subvectors.put(
        concat_ranges(np.arange(len(vectors)) * n_parts * width, lengths),
        scaled.astype(np.int64),
    )
    return subvectors


def _widen_for_sum(values: np.ndarray) -> np.ndarray:
    """Cast ``values`` to arbitrary-precision integers if their sum could overflow int64."""
    return (
        values
        if int(np.abs(values).max()) * values.size <= _MAX_INT64
        else values.astype(object)
    )
