"""A positive-unlabelled (PU) toxicity classifier, trained on known toxic texts and an unlabelled corpus.

Features are the words in a text and their stems. They are binary and can only raise the score, so
an insult is not diluted by pages of harmless text around it. Spark selects the features that are
much more frequent in the toxic texts than in the whole corpus, and
:mod:`~marquee.llm.pu_learning` fits their weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import (
    blocks,
    from_ragged,
    parts,
    concat_ranges,
    find_run_bounds,
    to_ragged,
)
from marquee.llm.codepoints import NUMBER, class_table, classify
from marquee.llm.pu_learning import Examples, fit_weights
from marquee.llm.workers import map_blocks, prepare_workers, to_utf8_bytes
from marquee.plans.keyed import can_broadcast
from marquee.plans.workspace import materialize_with_count

THRESHOLD = 0.5

_STEM_LENGTHS = range(4, 8)
# Log-odds of a text with no discriminative features. Sets the scale of the weights.
_BIAS = -2.0
# Limits memory use per task without affecting the counts.
_BLOCKS_PER_FLUSH = 8
# Feature selection thresholds: the number of toxic examples containing a feature, and its estimated precision.
_MIN_EXAMPLES = 3
_MIN_PRECISION = 0.6


class Features:
    """Extracts lower-cased words and stems from blocks of texts. Stems are marked with a trailing ``*``."""

    def __init__(self, names: pa.Array) -> None:
        self.names = names.cast(pa.large_string())
        self._classes = class_table()

    def all_in(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct features of each text, including those not in ``names``."""
        observed = self._present_in(texts)
        feature_ids = observed.known_in(texts)
        return pa.ListArray.from_arrays(
            feature_ids.offsets,
            observed.names.take(feature_ids.values).cast(pa.string()),
        )

    def counted_in(self, texts: pa.Array) -> pa.Table:
        """Return the ``name`` and document frequency ``n`` of each feature that :meth:`all_in` extracts."""
        observed = self._present_in(texts)
        counts = np.bincount(
            observed.known_in(texts).values, minlength=len(observed.names)
        )
        return pa.table({"name": observed.names.cast(pa.string()), "n": counts})

    def known_in(self, texts: pa.Array) -> pa.ListArray:
        """Return the known features of each text as indices into ``names``."""
        chunks, text_bounds = parts(texts)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(text_bounds))
        block_pairs = [np.zeros(0, np.int64)]
        for block in blocks(chunks):
            block_pairs.append(self._occurrences(block, text_ids))
            text_ids = text_ids[len(block) :]
        pairs = _sorted_distinct(np.concatenate(block_pairs))
        bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
        return pa.ListArray.from_arrays(bounds.astype(np.int32), pairs.astype(np.int32))

    def _present_in(self, texts: pa.Array) -> "Features":
        words = [self._words(block)[0].unique() for block in blocks(parts(texts)[0])]
        return Features(
            _extract_word_features(
                pa.chunked_array(words, pa.large_string()).unique()
            ).unique()
        )

    def _occurrences(self, texts: pa.Array, text_ids: np.ndarray) -> np.ndarray:
        """Return distinct (text id, feature id) pairs packed into int64s, with the text id in the high 32 bits."""
        words, word_to_text = self._words(texts)
        encoded = words.dictionary_encode()
        matches = (
            pc.index_in(_extract_word_features(encoded.dictionary), self.names)
            .fill_null(-1)
            .to_numpy()
        )
        by_word = matches.reshape(1 + len(_STEM_LENGTHS), -1).T
        n_known = (by_word >= 0).sum(axis=1)

        word_ids = encoded.indices.to_numpy()
        feature_ids = by_word[by_word >= 0][
            concat_ranges((np.cumsum(n_known) - n_known)[word_ids], n_known[word_ids])
        ]
        return _sorted_distinct(
            np.repeat(text_ids[word_to_text], n_known[word_ids]) << 32 | feature_ids
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all lower-cased alphanumeric runs and the index of the text each one came from."""
        data, text_bounds = to_ragged(pc.utf8_lower(texts.cast(pa.large_string())))
        classes, offsets = classify(data, self._classes)
        is_alnum = classes >= NUMBER
        run_starts = np.zeros(len(classes) + 1, bool)
        run_starts[1:-1] = is_alnum[1:] != is_alnum[:-1]
        run_starts[np.searchsorted(offsets, text_bounds)] = True
        run_starts = np.flatnonzero(run_starts[:-1])
        runs = from_ragged(data, np.append(offsets[run_starts], len(data))).view(
            pa.large_string()
        )
        n_words = np.diff(
            np.searchsorted(offsets[run_starts[is_alnum[run_starts]]], text_bounds)
        )
        return runs.filter(is_alnum[run_starts]), np.repeat(
            np.arange(len(texts)), n_words
        )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_run_bounds(values)[:-1]]


def _extract_word_features(words: pa.Array) -> pa.Array:
    """Return the words, followed by their prefix stems of each length."""
    wildcard, separator = (pa.scalar(text, pa.large_string()) for text in ("*", ""))
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS)
    return pa.concat_arrays(
        [
            words,
            *(pc.binary_join_element_wise(stem, wildcard, separator) for stem in stems),
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Discriminative words and stems with their log-odds weights."""

    features: Features
    weights: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            Examples.from_lists(self.features.known_in(texts)).scores(
                self.weights, _BIAS
            )
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 to ``docs``, replacing any existing column of that name.

        Texts are never truncated; null and empty texts get the lowest score. Rows are scored
        independently, so duplicates are kept and all other columns pass through unchanged.
        """
        return docs.withColumn("score", map_blocks(docs, text, self, "double"))

    def drop_toxic(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Filter ``docs`` to rows whose :meth:`score` is below ``THRESHOLD``, leaving the columns unchanged."""
        return docs.filter(map_blocks(docs, text, self, "double") < THRESHOLD)


def train(
    toxic: DataFrame,
    corpus: DataFrame,
    prior: float,
    text: str = "text",
    max_toxic: int = 5_000,
    max_unlabelled: int = 50_000,
) -> ToxicityModel:
    """Train a model on confirmed ``toxic`` texts and an unlabelled ``corpus``.

    Texts are deduplicated so that ordinary words in a heavily duplicated text do not look discriminative.
    ``prior`` is therefore the fraction of distinct corpus texts that are toxic.

    Document frequencies are computed over the whole corpus, and every discriminative feature is used in
    the fit. The weights are fitted on random samples of at most ``max_toxic`` and ``max_unlabelled``
    texts, each reduced to its feature ids.

    Null texts are treated as empty. If either input is empty or the prior is zero, the model flags nothing.
    """
    prepare_workers(corpus.sparkSession)
    toxic = _deduplicate_texts(toxic, text)
    corpus = _deduplicate_texts(corpus, text)
    positives, n_positives = materialize_with_count(
        _sample_by_hash(toxic, toxic.count(), max_toxic)
    )
    n_corpus = corpus.count()
    features = _select_discriminative_features(
        positives, n_positives, corpus, prior * n_corpus
    )
    if not len(features.names):
        return ToxicityModel(features, np.zeros(0))

    def collect_examples(df: DataFrame, max_rows: int) -> Examples:
        feature_ids = map_blocks(df, text, features.known_in, "array<int>")
        features_df = df.select(
            F.xxhash64(text).alias("hash"), feature_ids.alias("found")
        ).limit(max_rows)
        # Dropout is positional, so sort by hash to make the row order independent of the shuffle.
        return Examples.from_lists(
            features_df.toArrow().sort_by("hash")["found"].combine_chunks()
        )

    unlabelled = collect_examples(
        _sample_by_hash(corpus, n_corpus, max_unlabelled), max_unlabelled
    )
    weights = fit_weights(
        collect_examples(positives, max_toxic),
        unlabelled,
        len(features.names),
        prior,
        _BIAS,
    )
    return ToxicityModel(
        Features(features.names.filter(weights > 0)), weights[weights > 0]
    )


def _deduplicate_texts(df: DataFrame, text: str) -> DataFrame:
    """Return the distinct texts as bytes. If duplicate hashes can be broadcast, only their texts are shuffled."""
    texts = df.select(to_utf8_bytes(df, text).alias(text))
    hash_counts = texts.groupBy(F.xxhash64(text).alias("_hash")).count()
    dup_hashes, n_dup_hashes = materialize_with_count(
        hash_counts.filter(F.col("count") > 1).select("_hash")
    )
    if not can_broadcast(dup_hashes, n_dup_hashes):
        return texts.distinct()
    hash_matches = F.xxhash64(text) == F.col("_hash")
    unique, duplicates = (
        texts.join(F.broadcast(dup_hashes), hash_matches, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(duplicates.distinct())


def _sample_by_hash(df: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """Hash-sample a deduplicated ``df`` if it exceeds ``max_rows``, targeting 90% of the limit to leave headroom."""
    return (
        df
        if n_rows <= max_rows
        else df.filter(F.pmod(F.xxhash64(*df.columns), n_rows) < 0.9 * max_rows)
    )


def _select_discriminative_features(
    positives: DataFrame, n_positives: int, corpus: DataFrame, expected_toxic: float
) -> Features:
    """Select features that occur mostly in toxic texts, assuming ``corpus`` has about ``expected_toxic`` such texts."""
    candidates = _document_frequencies(positives, "in_positives").filter(
        F.col("in_positives") >= _MIN_EXAMPLES
    )
    counts = candidates.join(_document_frequencies(corpus, "in_corpus"), "name", "left")
    # Estimate precision with Bayes' rule. Add-one smoothing of the corpus count penalises rare features.
    precision = (
        F.col("in_positives")
        / max(n_positives, 1)
        * expected_toxic
        / (F.zeroifnull("in_corpus") + 1)
    )
    selected = counts.filter(precision >= _MIN_PRECISION).select("name")
    return Features(selected.toArrow()["name"].combine_chunks().sort())


def _document_frequencies(texts: DataFrame, count_column: str) -> DataFrame:
    """Count the texts containing each feature ``name``. Expects the output of :func:`_deduplicate_texts`."""
    return (
        texts.mapInArrow(_count_features, "name string, n long")
        .groupBy("name")
        .agg(F.sum("n").alias(count_column))
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies, pre-aggregated over several blocks at a time."""
    all_blocks = (texts for batch in batches for texts in blocks(batch.column(0)))
    for counts in batched(
        map(Features(pa.array([])).counted_in, all_blocks), _BLOCKS_PER_FLUSH
    ):
        summed = (
            pa.concat_tables(counts)
            .group_by("name", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from pa.table({"name": summed["name"], "n": summed["n_sum"]}).to_batches()
