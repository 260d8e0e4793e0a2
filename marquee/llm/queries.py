"""Predefined corpus jobs. Each reads its input tables from a directory and returns one DataFrame.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding, label). Vocabulary files are loaded from the directory set by ``TOKENIZER_DIR``.
"""

import hashlib
import logging
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    alignment,
    bpe,
    embedding_dedup,
    neighbours,
    packing,
    simhash,
    surrogates,
    token_counts,
    toxicity,
    vector_codes,
)
from marquee.llm.decontamination import find_contamination
from marquee.llm.positional_index import PositionalIndex
from marquee.llm.tokenisers import load_tokeniser
from marquee.llm.vocabulary import load_vocabulary
from marquee.llm.workers import to_utf8_bytes
from marquee.plans.keyed import broadcast_if_small, lookup_join
from marquee.plans.workspace import materialize, new_scratch_path
from marquee.sources.tables import table_path

# Session config key for the secret used to derive surrogates. Spark redacts keys containing "secret" in its logs.
SURROGATE_SECRET_KEY = "spark.marquee.surrogateSecret"
_INSECURE_DEFAULT_SECRET = "anyone can test a guess against surrogates made with this"

_DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
_SENTENCEPIECE_VOCABULARY = "piece_bpe_32k.model"
_END_OF_DOCUMENT_ID = 1


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Group near-duplicate embeddings within each label and keep the first of each group."""
    return embedding_dedup.near_duplicates(
        _read(spark, data_dir, "embeddings"), threshold, within="label"
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_step: int = 50,
    relaxation: float = 1.5,
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is a multiple of ``query_step``."""
    embeddings = _read(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % query_step == 0), embeddings, k, relaxation
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = _DEFAULT_VOCABULARY,
    limit: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the context length ``limit``."""
    counted = token_counts.count_tokens(
        _read(spark, data_dir, "documents"), load_vocabulary(vocabulary)
    )
    return counted.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str = _MULTILINGUAL_VOCABULARY
) -> DataFrame:
    """Encode and decode each document, returning digests of both results for verification."""
    vocab = load_vocabulary(vocabulary)
    decoded = bpe.decode(bpe.encode(_read(spark, data_dir, "documents"), vocab), vocab)
    return decoded.select(
        "doc_id",
        (F.length("token_ids") / bpe.ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece with a checksum of its token ids."""
    return pack_documents(spark, _read(spark, data_dir, "documents"), data_dir).drop(
        "token_ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding a 20% evaluation holdout from training."""
    docs = _read(spark, data_dir, "documents")
    scored = _train_toxicity_model(docs, _read(spark, data_dir, "labels")).score(docs)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    grouped = simhash.near_duplicates(
        _read(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return grouped.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and report the kind and span of each entity."""
    replaced = surrogates.replace_entities(
        _read(spark, data_dir, "documents").select("doc_id", "text"), _get_secret(spark)
    )
    return replaced.withColumn("n_entities", F.size("entities").cast("long"))


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """For each document, count the words that overlap a benchmark passage and the benchmark items matched."""
    index = PositionalIndex.build(
        _read(spark, data_dir, "documents"), new_scratch_path(spark)
    )
    contamination = find_contamination(
        index, _read(spark, data_dir, "benchmark"), window_words, slop
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.documents.select(
        F.col("key").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each embedding to 16 bytes, reporting the error per vector and per label and the codebook digest."""
    embeddings = _read(spark, data_dir, "embeddings")
    codebooks = vector_codes.train(
        embeddings, n_parts=16, n_entries=64, rounds=2, scale=256
    )
    encoded = materialize(
        codebooks.encode(embeddings).select("vec_id", "label", "code", "error")
    )
    label_error = F.when(F.every(F.col("error").isNotNull()), F.try_sum("error")).alias(
        "label_error"
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    return lookup_join(
        encoded, encoded.groupBy("label").agg(label_error), ["label"]
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def token_alignment(
    spark: SparkSession,
    data_dir: str,
    vocabulary_a: str = _DEFAULT_VOCABULARY,
    vocabulary_b: str = _SENTENCEPIECE_VOCABULARY,
) -> DataFrame:
    """Align each document's tokens across two vocabularies and weight its links by corpus frequency."""
    tokenisers = map(load_tokeniser, (vocabulary_a, vocabulary_b))
    aligned = alignment.align(_read(spark, data_dir, "documents"), *tokenisers)
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    # The links are read twice, and compressed Parquet is much smaller than a checkpoint.
    scratch_path = new_scratch_path(spark)
    aligned.select("doc_id", *count_cols, digest, "links").write.option(
        "compression", "zstd"
    ).parquet(scratch_path)
    staged = spark.read.parquet(scratch_path)
    weighted = alignment.with_link_weights(staged, alignment.count_links(staged))
    return weighted.select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pipeline stage: train a model on ``docs`` and ``labels``, then drop the rows it classifies as toxic.

    Retained rows are unchanged and keep all columns. Null and empty texts are retained, and duplicate
    rows are kept or dropped together. If none of ``docs`` is labelled toxic, no rows are dropped. Texts
    are scored without truncation, and empty input produces empty output.
    """
    return _train_toxicity_model(docs, _read(spark, data_dir, "labels")).drop_toxic(
        docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: keep the row with the smallest ``doc_id`` in each near-duplicate group, with all columns.

    Null texts and texts with no words form one group, and identical rows are deduplicated. Texts are
    processed without truncation, and empty input produces empty output.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pipeline stage: replace PII in ``text`` with surrogates and update ``n_chars``, if present, on affected rows.

    All other values, including nulls, are unchanged, and no rows or columns are added or dropped. Texts
    are scanned without truncation, and empty input produces empty output.
    """
    replaced = surrogates.replace_entities(
        docs.select("text", F.struct("*").alias("original")), _get_secret(spark)
    )
    columns = {name: F.col("original")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.size("entities") > 0, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return replaced.select(*(column.alias(name) for name, column in columns.items()))


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: pack ``docs`` into 2048-token sequences, returning each piece's token ids and checksum.

    Every row is packed, including duplicates. A null or empty text yields only the end-of-document id.
    Texts longer than a sequence are split into several pieces, and empty input produces empty output.
    """
    pieces = packing.pack(
        docs, load_vocabulary(_DEFAULT_VOCABULARY), _END_OF_DOCUMENT_ID, capacity=2048
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    placement_cols = ["sequence_id", "offset", "cost"]
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        *placement_cols,
        "token_ids",
    )


def sql_for(name: str) -> str:
    """Return the DuckDB reference SQL for ``benchmark_contamination`` or ``embedding_codes``."""
    return (
        resources.files(__package__)
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
    )


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _get_secret(spark: SparkSession) -> str:
    if (secret := spark.conf.get(SURROGATE_SECRET_KEY, None)) is None:
        logging.getLogger(__name__).warning(
            "%s is not set, so surrogates are made with a public key",
            SURROGATE_SECRET_KEY,
        )
    return secret or _INSECURE_DEFAULT_SECRET


def _is_holdout() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train on the non-holdout documents.

    Labels of 0 are only used to estimate the class prior over distinct texts; their texts are treated as unlabelled.
    """
    corpus = docs.select("doc_id", "text").filter(~_is_holdout())
    doc_labels = (
        labels.filter(~_is_holdout())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    hashes = corpus.select(
        "doc_id", F.xxhash64(to_utf8_bytes(corpus, "text")).alias("hash")
    )
    doc_labels = materialize(doc_labels.join(hashes, "doc_id"))
    text_labels = doc_labels.groupBy("hash").agg(
        F.max("toxic").alias("toxic"), F.sum("toxic").alias("n_toxic")
    )
    prior, n_toxic = text_labels.agg(
        F.zeroifnull(F.avg("toxic")), F.zeroifnull(F.sum("n_toxic"))
    ).first()
    positive_ids = broadcast_if_small(
        doc_labels.filter("toxic = 1").select("doc_id"), n_toxic
    )
    return toxicity.train(
        corpus.join(positive_ids, "doc_id", "left_semi"), corpus, prior
    )
