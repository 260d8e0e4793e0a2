"""Actor and director roles, so that each analysis can use one implementation for both."""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Role(Enum):
    """A credited role. People are identified by a composite key of id and name, since both have variants."""

    ACTOR = "actor"
    DIRECTOR = "director"

    @property
    def id_column(self) -> str:
        return f"{self.value}_id"

    @property
    def person(self) -> list[str]:
        return [self.id_column, "name"]


def is_enriched() -> Column:
    """Check whether a document has film details. A director struct with a null name or id still counts."""
    return F.col("director").isNotNull()


def select_cast_fields(cast_column: str, *fields: str) -> Column:
    """Project a cast array to ``fields``, so that other nested fields are pruned from the Parquet scan."""
    return F.arrays_zip(
        *(F.col(f"{cast_column}.{field}").alias(field) for field in fields)
    )


def explode_billed_people(docs: DataFrame, role: Role, *columns: str) -> DataFrame:
    """Return one row per document and person credited with its takings: the main cast or the director.

    A document without a director yields a row with a null id and name; one without a cast yields no rows.
    """
    if role is Role.DIRECTOR:
        return docs.select("director.director_id", "director.name", *columns)
    return docs.select(
        F.inline(select_cast_fields("main_cast", *role.person)), *columns
    )


def get_cast_members(docs: DataFrame, cast_column: str) -> DataFrame:
    """Return the distinct ``(release_id, actor_id)`` pairs from ``full_cast`` or ``main_cast``."""
    members = docs.select(
        "release_id", F.explode(f"{cast_column}.actor_id").alias("actor_id")
    )
    return members.filter(F.col("actor_id").isNotNull()).distinct()
