from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from claimcast.llm.queries import PACKING_TOKENIZER
from claimcast.llm.staging import materialise
from claimcast.llm.tokenizing import tokenizer_path
from claimcast.sources.tables import read_table, create_small_dataframe, table_path
from tests.llm.corpus import documents, edge_case_rows, random_text

FOOTER = random_text(900, 12)
QUESTION = random_text(901, 15)


def write_data_dir(spark, data_dir, rows, labels) -> str:
    tables = {
        "documents": documents(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": create_small_dataframe(spark, labels, "doc_id long, quality int"),
        "benchmark": create_small_dataframe(
            spark, [(1, QUESTION), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(data_dir), name))
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean = {i: random_text(i, 100) for i in range(60)}
    # Deliberately corrupted synthetic text.
    low_quality = {
        i: random_text(i, 100).upper().replace(" ", "!! ") for i in range(100, 130)
    }
    duplicates = {200: clean[20], 201: f"{clean[21]} more"}
    leaked = {300: f"{random_text(300, 80)} {QUESTION}"}
    with_footer = {i: f"{clean[i]}\n{FOOTER}" for i in range(6)}
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    raw = clean | with_footer | low_quality | duplicates | leaked
    data_dir = write_data_dir(spark, tmp_path, list(raw.items()), labels)

    final = clean | {5: with_footer[5]}
    expected = [
        clean | with_footer | duplicates | leaked,
        final | duplicates | leaked,
        final | leaked,
        final,
    ]
    docs = read_table(spark, data_dir, "documents")
    input_dtypes = docs.dtypes
    for (_, stage), expected_texts in zip(corpus_pipeline.STAGES, expected):
        docs = materialise(stage(spark, docs, data_dir))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes
        assert sorted((row.doc_id, row.text) for row in rows) == sorted(
            expected_texts.items()
        )
        assert all(
            row.n_chars == len(row.text) and row.kept_text == "extra" for row in rows
        )

    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    token_ids = {
        chunk.doc_id: np.frombuffer(chunk.ids, "<u4").tolist() for chunk in chunks
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids.items()
    } == final


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_data_dir(
        spark, tmp_path, edge_case_rows(), [(None, 1), (1003, None)]
    )
    doc_ids = {chunk.doc_id for chunk in corpus_pipeline.run(spark, data_dir).collect()}
    assert doc_ids == {None, -(2**63), 1000, 1003, 1004, 1005, 1006, 1008}


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).collect()
        == []
    )
