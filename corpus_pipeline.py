"""Pipeline that turns raw documents into packed training sequences.

It filters out toxic documents, removes near-duplicates, replaces PII with surrogate values, and then
tokenises and packs the remaining documents. Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir``
is the directory containing the ``documents`` and ``labels`` tables.
"""

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import queries
from marquee.plans.workspace import new_scratch_path
from marquee.sources.files import drafted, exists
from marquee.sources.tables import table_path

STAGES = [
    ("toxicity", queries.drop_toxic_documents),
    ("near_duplicates", queries.drop_near_copies),
    ("personal_data", queries.replace_personal_data),
    ("packing", queries.pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed chunks.

    Each stage is checkpointed as Parquet under ``output`` (by default a new directory in the cluster's
    shared scratch space) and read back by the next. Losing an executor therefore recomputes at most part of
    one stage, and an interrupted run resumes after its last completed stage when given the same ``output``.
    """
    output = output or new_scratch_path(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        if not exists(spark, f"{output}/{name}"):
            with drafted(spark, f"{output}/{name}") as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
