"""Store backups: one JSON document per line, plus a count file with the expected document count."""

import operator
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from marquee.functions.parsing import parse_count_file
from marquee.functions.strict_json import parse_json_object
from marquee.plans.keyed import (
    with_pushdown_barrier,
    lookup_join,
    intersect_keys,
    split_by_bloom_filter,
    repartition_if_small,
)
from marquee.plans.workspace import materialize
from marquee.schemas import (
    BACKUP_FILES,
    DOUBLE,
    REQUIRED_COLUMNS,
    TEXT,
    WEEK_DOCS,
    make_struct,
)
from marquee.sources.files import create_text, read_text


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each backup line into a ``document`` struct column, which is null for invalid lines.

    A line is valid if it is one complete JSON object, each known key holds null or a value of
    its column's type, and no required column is null. Unknown keys are ignored.
    """
    variant_doc = parse_json_object(F.col("line"), _to_variant_schema(WEEK_DOCS))
    parsed = with_pushdown_barrier(
        repartition_if_small(lines, "line_id"), "_loose", variant_doc
    )
    return with_pushdown_barrier(parsed, "document", _validate_document("_loose")).drop(
        "_loose"
    )


def get_backup_status(backup_files: DataFrame) -> DataFrame:
    """Return each backup's action: ``load`` if it is new, ``reload`` if it has grown, otherwise ``keep``."""
    expected_count = parse_count_file(F.col("announced_count"))
    restored_count = parse_count_file(F.col("local_count"))
    action = (
        F.when(F.col("local_count").isNull(), "load")
        .when(expected_count > restored_count, "reload")
        .otherwise("keep")
    )
    return backup_files.select(
        "backup_id",
        expected_count.alias("announced"),
        restored_count.alias("restored"),
        action.alias("action"),
    )


def check_completeness(
    docs: DataFrame, backup_files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Reconcile the expected, delivered and stored document counts for each backup."""
    delivered_ids = materialize(
        parse_lines(lines)
        .groupBy("backup_id", F.col("document.doc_id").alias("doc_id"))
        .agg(F.count("*").alias("n_lines"))
    )
    stored_ids = intersect_keys(docs, delivered_ids, ["doc_id"]).withColumn(
        "stored", F.lit(True)
    )
    counts = (
        lookup_join(delivered_ids, stored_ids, ["doc_id"], "left")
        .groupBy("backup_id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count("doc_id").alias("delivered"),
            F.count("stored").alias("in_store"),
        )
    )
    return (
        get_backup_status(backup_files)
        .select("backup_id", F.col("announced").alias("expected"))
        .join(counts, "backup_id", "left")
        .fillna(0, ["n_lines", "delivered", "in_store"])
        .withColumn(
            "complete", F.coalesce(F.col("in_store") >= F.col("expected"), F.lit(False))
        )
    )


def detect_drift(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Find valid backup lines that differ from the stored document with the same id, and list the differing columns.

    A restore never overwrites, so these differences would otherwise go unnoticed.
    """
    backup_docs = materialize(
        parse_lines(lines).select("line_id", "backup_id", "document.doc_id", "document")
    )
    # The Bloom filter prunes unrelated stored documents before the expensive join, even with too many ids to broadcast.
    candidate_docs, _ = split_by_bloom_filter(
        docs.select(*WEEK_DOCS.names).filter(F.col("doc_id").isNotNull()),
        backup_docs,
        ["doc_id"],
    )
    differing_columns = (
        F.when(~F.col(name).eqNullSafe(F.col(f"document.{name}")), name)
        for name in WEEK_DOCS.names
    )
    return (
        lookup_join(backup_docs, candidate_docs, ["doc_id"])
        .withColumn("differing_columns", F.array_compact(F.array(*differing_columns)))
        .filter(F.size("differing_columns") > 0)
        .select("line_id", "backup_id", "doc_id", "release_id", "differing_columns")
    )


def write_backup(docs: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Write all documents to a new folder, as ``parquet`` or as restorable ``json`` lines.

    The count file is written last, so a backup without one is known to be incomplete.
    """
    spark = docs.sparkSession
    docs.select(*WEEK_DOCS.names).write.format(file_format).save(f"{folder}/documents")
    create_text(
        spark,
        f"{folder}/count.txt",
        f"{read_backup(spark, folder, file_format).count()}\n",
    )


def read_backup(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the documents from a folder written by :func:`write_backup`."""
    return spark.read.schema(WEEK_DOCS).format(file_format).load(f"{folder}/documents")


def read_as_restore_inputs(
    spark: SparkSession, folder: str, backup_id: int
) -> tuple[DataFrame, DataFrame]:
    """Read a ``json`` backup from :func:`write_backup` as the files and lines DataFrames that a restore expects."""
    backup_file_rows = [
        (backup_id, None, read_text(spark, f"{folder}/count.txt"), None)
    ]
    lines = spark.read.text(f"{folder}/documents").select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(backup_id).cast("bigint").alias("backup_id"),
        F.col("value").alias("line"),
    )
    return spark.createDataFrame(backup_file_rows, BACKUP_FILES), lines


def announced_count(spark: SparkSession, folder: str) -> int:
    """Read the expected document count from the count file written by :func:`write_backup`."""
    return int(read_text(spark, f"{folder}/count.txt"))


def _to_variant_schema(data_type: DataType) -> DataType:
    """Replace the string and double types in ``data_type`` with variants, which preserve the JSON type.

    Spark's JSON reader is strict about other types, but would coerce any value to a string and
    strings such as "Infinity" to a double.
    """
    if isinstance(data_type, StructType):
        return make_struct(
            **{field.name: _to_variant_schema(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_variant_schema(data_type.elementType))
    return VariantType() if data_type in (TEXT, DOUBLE) else data_type


@cache
def _validate_document(column: str) -> Column:
    """Cast the variant-typed document in ``column`` to ``WEEK_DOCS``, or return null if it fails validation."""
    variant_doc = F.col(column)
    not_null_checks = [
        variant_doc[name].try_cast("string").isNotNull() for name in REQUIRED_COLUMNS
    ]
    is_valid = reduce(
        operator.and_, [*not_null_checks, *_type_checks(variant_doc, WEEK_DOCS)]
    )
    return F.when(is_valid, variant_doc.try_cast(WEEK_DOCS))


def _type_checks(
    value: Column, data_type: DataType, field_name: str = ""
) -> list[Column]:
    """Build predicates that check every variant nested in ``value`` against its declared type."""
    if isinstance(data_type, StructType):
        return [
            check
            for f in data_type
            for check in _type_checks(value[f.name], f.dataType, f.name)
        ]
    if isinstance(data_type, ArrayType):
        matches_type = F.forall(
            value,
            lambda x: reduce(operator.and_, _type_checks(x, data_type.elementType)),
        )
    elif data_type == TEXT:
        matches_type = F.schema_of_variant(value).isin("VOID", "STRING")
    elif data_type == DOUBLE:
        matches_type = F.schema_of_variant(value).rlike("^(VOID|BIGINT|DECIMAL|DOUBLE)")
        if field_name == "rating":
            matches_type |= value.try_cast("string") == "NaN"
    else:
        return []
    return [value.isNull() | matches_type]
