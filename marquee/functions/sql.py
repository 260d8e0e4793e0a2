"""Spark SQL equivalents of the display formatters in :mod:`marquee.functions.formatting`."""

from pyspark.sql import SparkSession

_SQL_FUNCTION_DEFINITIONS = {
    "format_money(amount BIGINT)": "concat('$', format_number(amount, 2))",
    "format_duration(minutes INT)": (
        "if(minutes >= 0, format_string('%d h %d mins', minutes div 60, minutes % 60), NULL)"
    ),
    "share_pct(part DOUBLE, whole DOUBLE)": "try_cast(try_divide(part, whole) * 100 AS BIGINT)",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``format_money``, ``format_duration`` and ``share_pct`` as temporary SQL functions."""
    for signature, body in _SQL_FUNCTION_DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
