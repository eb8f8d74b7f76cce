"""End-to-end tests of the five pipeline stages on synthetic data. The toxic word is made up."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import make_documents_df, random_text
from tests.support import rows_of
from touchline.sources.scratch import stage
from touchline.sources.tables import create_literal_df

FOOTER = "All rights in this page are reserved by nobody in particular."


def write_input_tables(documents_df, labels, data_dir):
    documents_df.write.parquet(str(data_dir / "documents.parquet"))
    labels = create_literal_df(
        documents_df.sparkSession, labels, "doc_id long, toxic int"
    )
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, encode):
    rng = random.Random(1)
    texts = {n: random_text(rng, 60) + " grelch" * (n % 10 == 0) for n in range(600)}
    texts |= {n: f"{texts[n]}\n{FOOTER}" for n in range(11, 19)}
    texts |= {601: texts[1], 602: texts[1].upper().replace(" ", "  ")}
    documents_df = make_documents_df(
        spark, [(n, texts[n], "en", "hot" if n % 7 else "cold") for n in texts]
    )
    data_dir = write_input_tables(
        documents_df, [(n, int(n % 10 == 0)) for n in range(300)], tmp_path
    )

    outputs = []
    for _, run_stage in corpus_pipeline.STAGES:
        outputs.append(
            stage(run_stage(spark, outputs[-1] if outputs else documents_df, data_dir))
        )
    assert all(output.dtypes == documents_df.dtypes for output in outputs[:-1])
    non_toxic, trimmed, deduplicated, mixed = (
        rows_of(output, "doc_id", "text") for output in outputs[:-1]
    )
    assert non_toxic == [(n, text) for n, text in texts.items() if n % 10]
    assert dict(trimmed) == {n: text.split("\n")[0] for n, text in non_toxic} | {
        18: texts[18]
    }
    assert deduplicated == trimmed[:-2]
    assert set(mixed) < set(deduplicated)
    assert sum(n % 7 == 0 for n, _ in mixed) > 2 * sum(
        n % 7 == 0 for n, _ in deduplicated
    )
    packed = rows_of(outputs[-1], "doc_id", "n_tokens")
    assert packed == [(n, len(encode(text)) + 1) for n, text in mixed]


@pytest.mark.parametrize("table", ["odd_documents", "no_documents"])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, request, table):
    documents_df = request.getfixturevalue(table)
    batches_df = corpus_pipeline.run(
        spark, write_input_tables(documents_df, [], tmp_path)
    )
    assert batches_df.isEmpty() == documents_df.isEmpty()
