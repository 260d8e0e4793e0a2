"""Strict JSON parsing that rejects malformed input Spark's reader would silently accept."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.schemas import BIGINT, TEXT, make_struct

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct; null unless it is exactly one JSON object that conforms to ``schema``.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the text
    is wrapped in an envelope whose last field, ``seal``, is a checksum of the text. The parser only
    reaches that field if the text is a single value with nothing after it.
    """
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"body":'), text, F.lit(',"seal":'), checksum.cast("string"), F.lit("}")
    )
    parsed = F.from_json(
        envelope, make_struct(body=schema, seal=BIGINT, corrupt=TEXT), _JSON_OPTIONS
    )
    validated = F.filter(
        F.array(parsed), lambda x: x["corrupt"].isNull() & (x["seal"] == checksum)
    )
    return F.get(validated, 0)["body"]
