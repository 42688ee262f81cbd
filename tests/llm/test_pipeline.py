"""Test that each corpus pipeline stage removes only the test data it targets."""

import pyarrow as pa
import pytest

import corpus_pipeline
from candlewick.llm.simhash import fingerprint
from candlewick.scratch import materialize
from tests.llm.corpus import (
    collect_by_id,
    make_document_table,
    documents,
    replace_random_words,
    generate_text,
    write_folder,
)

pytestmark = pytest.mark.usefixtures("bpe")

BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture
def folder(tmp_path):
    items = pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]})
    return write_folder(tmp_path, benchmark=items, documents=make_document_table([]))


def test_each_stage_produces_expected_output(spark, folder, bpe):
    line = generate_text("line", 60)
    body = generate_text("body", 300)
    texts = {
        1: f"{body}\n{line}",
        2: "too short",
        3: None,
        4: f"{generate_text(4, 80)}\n{replace_random_words(line, 1)}",
        5: f"{body}\n{line}",
        6: f"{body} {line}".replace(" ", "\t"),
        7: f"{generate_text(7, 80)} {BENCHMARK_ITEM}",
        8: f"{generate_text(8, 20_000)} {BENCHMARK_ITEM}",
        None: generate_text(9, 80),
    }
    docs = documents(spark, [*texts.items(), (8, texts[8])], clashing=True)
    assert (
        docs.filter("doc_id IN (1, 6)")
        .select(fingerprint(docs.text))
        .distinct()
        .count()
        == 1
    )

    input_columns, ids_per_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, folder))
        ids_per_stage.append(
            sorted(row.doc_id or 0 for row in docs.select("doc_id").collect())
        )
    assert ids_per_stage == [
        [0, 1, 4, 5, 6, 7, 8, 8],
        [0, 1, 4, 6, 7, 8, 8],
        [0, 1, 4, 7, 8],
        [0, 1, 4, 8],
        [0, 1, 4, 8],
    ]
    assert docs.columns == [*input_columns, "token_ids", "n_tokens"]
    for doc_id, (text, n_chars, token_ids) in collect_by_id(
        docs, "text", "n_chars", "token_ids"
    ).items():
        assert text == (
            generate_text(4, 80) if doc_id == 4 else texts[doc_id]
        ) and n_chars == len(text)
        assert bpe.decode(pa.array([token_ids])).to_pylist() == [text.encode()]


def test_downstream_stages_accept_null_and_empty_texts(spark, folder):
    docs = documents(spark, [(1, None), (2, "")])
    row_counts = [
        stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [0, 2, 1, 2, 2]


def test_empty_input(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
