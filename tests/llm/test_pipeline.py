"""End-to-end tests for the corpus pipeline on sample data and edge-case tables."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import to_multiset, documents

PII_PATTERN = re.compile(
    r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\b[2-6]\d{15}\b|\d+\.\d+\.\d+\.\d+|AKIA\w{16}|(?<=password=)\w+"
)


def find_pii(text: str) -> list[str]:
    """Return PII matches, skipping the sample's long numbers that fail the Luhn check and so are not card numbers."""

    def luhn_sum(number: str) -> int:
        return sum(
            sum(divmod(int(digit) * (2 - position % 2), 10))
            for position, digit in enumerate(number)
        )

    return [
        value
        for value in PII_PATTERN.findall(text)
        if not value.isdigit() or luhn_sum(value) % 10 == 0
    ]


def read_stage_outputs(spark, data_dir: str, output: str) -> list:
    corpus_pipeline.run(spark, data_dir, output)
    return [
        spark.read.parquet(f"{output}/{name}") for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_processes_previous_stage_output(
    spark, samples, tmp_path, vocabulary
):
    docs, labels = (
        spark.read.parquet(f"{samples}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    *tables, pieces = read_stage_outputs(spark, f"{samples}/sf0.1", str(tmp_path))
    assert all(table.dtypes == docs.dtypes for table in tables)
    non_toxic, deduplicated, redacted = (
        {row.doc_id: row for row in table.collect()} for table in tables
    )

    outcome_counts = Counter(
        (row.toxic, row.doc_id in non_toxic) for row in labels.collect()
    )
    assert (
        outcome_counts[1, False] > 9 * outcome_counts[1, True]
        and outcome_counts[0, True] > 99 * outcome_counts[0, False]
    )

    assert all(non_toxic[key] == row for key, row in deduplicated.items())
    assert (
        0.85 * len(non_toxic)
        < len(deduplicated)
        == len({row.text for row in deduplicated.values()})
        < len(non_toxic)
    )

    assert redacted.keys() == deduplicated.keys()
    for key, row in deduplicated.items():
        pii_values = find_pii(row.text)
        assert not any(value in redacted[key].text for value in pii_values)
        assert redacted[key] == row or pii_values or "token = " in row.text.lower()
        assert redacted[key].n_chars == len(redacted[key].text)

    decoded_texts = dict.fromkeys(redacted, b"")
    for piece in pieces.orderBy("start").collect():
        decoded_texts[piece.doc_id] += b"".join(
            map(vocabulary.tokens.__getitem__, memoryview(piece.token_ids).cast("I"))
        )
    assert decoded_texts == {
        key: row.text.encode() + vocabulary.tokens[1] for key, row in redacted.items()
    }


@pytest.mark.parametrize("empty", [False, True])
def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, tmp_path, empty):
    # The email address is synthetic.
    docs = odd_docs.unionByName(
        documents(spark, [(8, "Write to jo@mail.example")]), allowMissingColumns=True
    )
    docs.limit(0 if empty else 100).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame(
        [(1, 1), (2, None), (5, 0), (5, 0), (None, 1), (99, 1)],
        "doc_id long, toxic int",
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    non_toxic, deduplicated, redacted, pieces = read_stage_outputs(
        spark, str(tmp_path), f"{tmp_path}/stages"
    )
    assert non_toxic.dtypes == deduplicated.dtypes == redacted.dtypes == docs.dtypes
    assert non_toxic.count() == (0 if empty else docs.count())
    expected_ids = (
        Counter() if empty else Counter([(1,), (4,), (5,), (None,), (-7,), (8,)])
    )
    assert (
        to_multiset(redacted, "doc_id")
        == to_multiset(pieces.filter("start = 0"), "doc_id")
        == expected_ids
    )
    assert to_multiset(
        redacted.exceptAll(deduplicated), "doc_id", "n_chars"
    ) == Counter([] if empty else [(8, 24)])


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def build_stages(*expressions: str) -> list:
        return [
            (f"stage{n}", lambda _, docs, __, expr=expr: docs.selectExpr(expr))
            for n, expr in enumerate(expressions)
        ]

    documents(spark, [(1, "text")]).write.parquet(f"{tmp_path}/documents.parquet")
    failing_expr = "int(raise_error('simulated stop')) AS doc_id"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", build_stages("doc_id + 1 AS doc_id", failing_expr)
    )
    with pytest.raises(Exception, match="simulated stop"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", build_stages(failing_expr, "doc_id * 10 AS doc_id")
    )
    assert corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/stages"
    ).collect() == [(20,)]
