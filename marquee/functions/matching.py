"""Column expressions for matching Perl-style regular expressions.

Matching runs in the JVM and falls back to a Python UDF for the few patterns that Java does not support; see
:mod:`~marquee.functions.perl_regex`.
"""

import sys

import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType

from marquee.functions.perl_regex import translate
from marquee.functions.required_text import extract_required_literals
from marquee.schemas import TEXT, make_struct

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TRANSLATION_SCHEMA = make_struct(
    pattern=TEXT, for_java=BooleanType(), required=ArrayType(TEXT)
)
# Perl aborts on infinite recursion in a pattern. Here it is detected by the match timing out.
_REGEX_TIMEOUT_SECONDS = 1.0


def contains_pattern(pattern: str, text: Column) -> Column:
    """Return whether ``text`` contains ``pattern``, or null for null input. A malformed pattern raises an error."""
    translated, for_java = translate(pattern)
    if for_java:
        return text.rlike(translated)
    compiled = regex.compile(translated)

    @F.arrow_udf("boolean")
    def search_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if x is None else _search_with_timeout(x, compiled)
                for x in texts.to_pylist()
            ],
            pa.bool_(),
        )

    return search_udf(text)


def with_translated_patterns(searches: DataFrame, ignore_case: bool) -> DataFrame:
    """Translate each ``argument`` regex, adding ``pattern``, ``for_java``, ``required`` (literals) and ``valid``."""

    @F.arrow_udf(_TRANSLATION_SCHEMA)
    def compile_udf(raw_patterns: pa.Array) -> pa.Array:
        return pa.array(
            [_compile(x, ignore_case) for x in raw_patterns.to_pylist()],
            to_arrow_type(_TRANSLATION_SCHEMA),
        )

    # Compiling is the only reliable way to validate a pattern; ``try_reflect`` returns null if it throws.
    java_compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), "pattern"
    )
    translated = searches.withColumn("compiled", compile_udf("argument")).select(
        *searches.columns, "compiled.*"
    )
    return translated.withColumn(
        "valid",
        F.when(F.col("for_java"), java_compiled)
        .otherwise(F.col("pattern"))
        .isNotNull(),
    )


def filter_matching_texts(texts: Column) -> Column:
    """Filter the ``texts`` array to the elements that match the row's ``pattern``, which must be valid.

    Returns null if matching times out or runs out of memory, as happens with infinite recursion.
    """

    @F.arrow_udf("array<string>")
    def filter_udf(patterns: pa.Array, text_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_filter_with_timeout, patterns.to_pylist(), text_lists.to_pylist()),
            pa.list_(pa.string()),
        )

    java_matches = F.filter(texts, lambda text: F.regexp_instr(text, "pattern") > 0)
    return F.when(F.col("for_java"), java_matches).otherwise(
        filter_udf("pattern", F.when(~F.col("for_java"), texts))
    )


def _compile(raw_pattern: str, ignore_case: bool) -> tuple:
    try:
        pattern, for_java = translate(raw_pattern, ignore_case)
        if not for_java:
            _search_with_timeout("", regex.compile(pattern))
        return pattern, for_java, extract_required_literals(raw_pattern)
    except (
        ValueError,
        regex.error,
        OverflowError,
        RecursionError,
        TimeoutError,
        MemoryError,
    ):
        return None, None, None


def _filter_with_timeout(pattern: str, texts: list[str] | None) -> list[str] | None:
    try:
        compiled = texts and regex.compile(pattern)
        return texts and [
            text for text in texts if _search_with_timeout(text, compiled)
        ]
    except (TimeoutError, MemoryError):
        return None


def _search_with_timeout(text: str, compiled: "regex.Pattern") -> bool:
    return compiled.search(text, timeout=_REGEX_TIMEOUT_SECONDS) is not None
