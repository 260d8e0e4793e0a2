"""Test reads with a SparkSession created outside the library."""

from marquee.session import COMPRESSION_FACTOR_KEY
from marquee.sources.tables import read_docs


def test_read_applies_default_compression_factor_unless_configured(
    spark, configure, awkward_dir
):
    def estimate_size_bytes() -> int:
        return int(
            read_docs(spark, awkward_dir)
            ._jdf.queryExecution()
            .optimizedPlan()
            .stats()
            .sizeInBytes()
        )

    configure({COMPRESSION_FACTOR_KEY: "1"})
    on_disk_bytes = estimate_size_bytes()
    spark.conf.unset(COMPRESSION_FACTOR_KEY)
    assert estimate_size_bytes() == 10 * on_disk_bytes
