import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_keeps_columns,
    make_documents_df,
    replace_random_words,
    make_text,
)

FOOTER = "Accept all cookies"
QUESTION = make_text(20, "question")


def write_tables(spark, folder, rows, labels):
    tables = {
        "documents": make_documents_df(spark, rows, ", source string, n_chars long"),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return spark.read.parquet(str(folder / "documents.parquet"))


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    texts = {n: f"{make_text(60, n)}\n{FOOTER}" for n in range(300)}
    toxic_ids = set(range(0, 200, 5))
    # Use a made-up word as the toxic term.
    texts |= {n: f"zorxwhack {texts[n]}" for n in toxic_ids}
    texts |= {n: texts[201] for n in range(202, 222)}
    texts |= {
        231: replace_random_words(make_text(60, 230), 1, 0),
        240: f"{make_text(60, 240)} {QUESTION}",
    }
    texts |= {250: None, 251: "", 252: make_text(20_000, "long")}
    rows = [(n, text, f"site{n % 20}", None) for n, text in texts.items()]
    rows += [rows[260], (None, "no id", None, None)]
    docs = write_tables(
        spark, tmp_path, rows, [(n, int(n in toxic_ids)) for n in range(150)]
    )

    expected_drops = [toxic_ids, set(), {*range(202, 222), 231}, {240}]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, expected_drops):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert_keeps_columns(docs, input_docs)
        assert {r.doc_id for r in input_docs.collect()} - {
            r.doc_id for r in docs.collect()
        } == dropped_ids

    output_by_id = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    assert len(output_by_id) == docs.count() and output_by_id[201] == (
        make_text(60, 201),
        len(make_text(60, 201)),
    )
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs, "").collect()
    } == set(output_by_id)


@pytest.mark.parametrize("rows", [[], [(7, "only text", None, 9)]])
def test_run_handles_empty_or_single_document_input(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows, [])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "length", "offset"
    )
    assert pieces.collect() == [(7, 3, 0)] * len(rows)
