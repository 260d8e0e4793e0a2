"""Small synthetic corpora and shared test helpers."""

import random
from collections import Counter

from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ün".split()
# Output and intermediate column names used by the operators.
_CONFLICTING_COLUMNS = """fingerprint component_id node root identity row row_id key score n_tokens token_ids decoded start length
offset shard place entities kind value people gaps candidates licence folder content weight rank block""".split()

# Texts biased towards edge cases in pre-tokenisation and BPE merging.
edge_case_texts = st.lists(
    st.sampled_from(
        [
            *"''  \n\t\rstmdrvellaZ19.=é中😀\x00\x1c\x85\xa0　",
            "the",
            "====",
            "aaaa",
            "<|endoftext|>",
            "<|end",
        ]
    )
    | st.characters(exclude_categories=["Cs"]),
    max_size=40,
).map("".join)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "It's said twice, isn't it?"),
    (5, "It's said twice, isn't it?"),
    (6, "it's SAID twice,\nisn't it?"),
    (None, "A text without an id: 中文, ελληνικά 😀<|endoftext|>and more"),
    (-7, generate_text(7, 250_000)),
]


def documents(spark, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs, leaving the other columns null."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return spark.createDataFrame([(*row, None, None, None) for row in rows], schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in _CONFLICTING_COLUMNS})


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    while pending_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
