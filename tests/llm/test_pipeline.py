"""Test the pipeline end to end on a synthetic corpus with documents that exercise each stage."""

import pytest

import corpus_pipeline
from crosstick.llm import encoding, queries
from crosstick.llm.tokenizer import resolve_tokenizer_path
from tests.builders import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_DOCS, make_documents_df, generate_text

CLEAN_DOCS = [(i, generate_text(i, 120)) for i in range(90)]
TOXIC_DOCS = [(i, f"{generate_text(i, 120)} quaxjow") for i in range(100, 140)]
PASSAGE = generate_text(999, 60)


def write_tables(spark, data_dir, rows, labels) -> str:
    make_documents_df(spark, rows).selectExpr(
        "*", "length(text) AS n_chars"
    ).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    long_doc = (300, generate_text(300, 30_000))
    menu_text = " | ".join(generate_text(200, 120).split())
    docs_to_drop = [
        (200, menu_text),
        (201, f"{CLEAN_DOCS[0][1]} more"),
        CLEAN_DOCS[1],
        (None, generate_text(202, 99)),
    ]
    shared_passage_docs = [
        (i, f"{PASSAGE} {generate_text(i, 120)}") for i in (210, 211)
    ]
    labels = [
        (doc_id, int(doc_id >= 100)) for doc_id, _ in CLEAN_DOCS[:80] + TOXIC_DOCS[:35]
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [
            *EDGE_CASE_DOCS,
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *docs_to_drop,
            *shared_passage_docs,
            long_doc,
        ],
        labels,
    )
    stage_inputs = {}

    def spy_on_stage(name, stage_fn):
        return name, lambda spark, docs_df, input_dir: stage_inputs.update(
            {name: docs_df.toPandas()}
        ) or stage_fn(spark, docs_df, input_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )

    packed_df = corpus_pipeline.run(spark, data_dir)

    assert [len(docs_pdf) for docs_pdf in stage_inputs.values()] == [
        147,
        107,
        96,
        93,
        93,
    ]
    assert all(
        list(docs_pdf.columns) == list(stage_inputs["toxicity"].columns)
        for docs_pdf in stage_inputs.values()
    )
    assert (
        stage_inputs["packing"].n_chars == stage_inputs["packing"].text.str.len()
    ).all()
    decoded_df = encoding.decode(
        packed_df.where("doc_id != 300"), resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    expected = [
        *CLEAN_DOCS,
        *((i, generate_text(i, 120)) for i, _ in shared_passage_docs),
    ]
    assert_rows_equal(decoded_df, [(doc_id, f"{text}!") for doc_id, text in expected])
    assert packed_df.where("doc_id = 300").count() > 30


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_empty_input(spark, tmp_path, name, stage):
    data_dir = write_tables(spark, tmp_path, [], [])

    assert (
        stage(
            spark, queries.read_table(spark, data_dir, "documents"), data_dir
        ).collect()
        == []
    )
