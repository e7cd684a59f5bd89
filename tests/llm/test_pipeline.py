"""End-to-end tests for the five-stage pipeline. The junk text and the credential are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from bookgauge.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LANGUAGES,
    EDGE_CASE_ROWS,
    prose,
    add_conflicting_columns,
)
from tests.rows import table


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [
        (i, prose(i, 120, lang), lang, lang) for i, lang in enumerate([*LANGUAGES] * 20)
    ]
    vowel_mapping = str.maketrans("aeiou", "yxqjv")
    third_lang_rows = [
        (i, prose(i).translate(vowel_mapping), "yy", None) for i in range(40, 60)
    ]
    clean_rows += third_lang_rows
    multilingual_text = " ".join(
        text[:700]
        for _, text, _, _ in (clean_rows[0], clean_rows[1], third_lang_rows[0])
    )
    dirty_rows = [
        (100, prose("shouted").upper(), "aa"),
        (101, multilingual_text, None),
        (102, clean_rows[2][1], "aa"),
        (103, clean_rows[3][1] + " brr", "zz"),
        (104, prose("leak") + " password=made/up/for/a/test ka", "aa"),
    ]
    short_rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 20]
    docs = table(
        spark, DOCUMENTS_SCHEMA, clean_rows + dirty_rows + short_rows + clean_rows[:1]
    )
    add_conflicting_columns(docs, "row kept score").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    tokens_by_doc = {}
    for segment in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    expected = {row[0]: row[1] for row in clean_rows} | {
        104: prose("leak") + " password=[SECRET] ka"
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


def test_stages_accept_empty_input_and_all_but_last_preserve_schema(spark, no_docs):
    results = [stage(spark, no_docs, "") for _, stage in corpus_pipeline.STAGES]
    assert all(result.collect() == [] for result in results)
    assert all(result.dtypes == no_docs.dtypes for result in results[:-1])
