"""Tests for the slicing, grouping, counting and sampling helpers shared by all corpus operators."""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from bookgauge.llm.prefilter import flag_possible_matches
from bookgauge.llm.sampling import MAX_LABELS, sample, sample_by_label
from bookgauge.llm.words import collect_top_words, count_words, split_lowered
from bookgauge.llm.workers import (
    SLICE_BYTES,
    add_text_derived_columns,
    map_groups,
    iter_slices,
)
from tests.compare import assert_same_rows, plan_of
from tests.llm.corpus import tokenize_words
from tests.rows import table


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["x" * (SLICE_BYTES // 3), "", "x" * 2 * SLICE_BYTES] * 4)
    chunks = [texts[text_slice] for text_slice in iter_slices(texts)]
    assert len(chunks) > 3 and pa.concat_arrays(chunks) == texts


def test_derived_column_replaces_existing_column_and_is_computed_once(spark):
    # The second text is deliberately invalid UTF-8.
    df = spark.range(2).selectExpr(
        "if(id = 0, NULL, string(X'61FF')) AS text", "0 AS Size"
    )
    result_df = add_text_derived_columns(
        df, "size int", lambda texts: [pc.utf8_length(texts)]
    ).where("size >= 0")
    assert plan_of(result_df).count("ArrowEvalPython") == 1
    assert result_df.columns == ["text", "size"]
    assert_same_rows(result_df.select("size"), [(0,), (2,)])


def test_map_groups_passes_complete_sorted_groups_across_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    def collect_ids(batches):
        yield [[[value for batch in batches for value in batch["id"].to_pylist()]]]

    df = session.range(0, 60, 1, 3).selectExpr("id % 3 AS key", "id")
    result_df = map_groups(df, "key", "id", "ids array<bigint>", collect_ids)
    assert_same_rows(result_df, [(list(range(key, 60, 3)),) for key in range(3)])


def test_word_counts_are_exact_per_label(odd_docs):
    rows = odd_docs.collect()
    expected = Counter(
        (row.lang, word) for row in rows for word in tokenize_words(row.text)
    )
    counts = count_words(odd_docs, split_lowered, "lang")
    assert_same_rows(counts, [(*key, count) for key, count in expected.items()])


def test_top_words_include_all_tied_words_or_none(spark):
    rows = [("a", 5), ("b", 3), ("c", 3), ("x" * 99, 9)]
    counts = table(spark, "word string, count bigint", rows)
    assert collect_top_words(counts, 2)["word"].to_pylist() == ["a"]
    assert collect_top_words(counts, 3)["word"].to_pylist() == ["a", "b", "c"]


def test_sample_is_independent_of_partitioning_and_duplicates(spark):
    id_col = col("id")
    sampled = sample(spark.range(0, 2000, 1, 1), id_col, id_col, 20)
    skewed_df = spark.range(-9000, 2000, 1, 4).selectExpr("greatest(id, 0L) AS id")
    assert len(set(sampled)) == 20 and sample(skewed_df, id_col, id_col, 20) == sampled
    with pytest.raises(ValueError, match="distinct labels"):
        sample_by_label(spark.range(MAX_LABELS + 1), id_col, id_col, id_col, 1)


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = flag_possible_matches(
        spark.range(50_000), spark.range(0, 50_000, 10), "id"
    )
    candidate_ids = {row.id for row in flagged_df.where("possible").collect()}
    assert candidate_ids >= set(range(0, 50_000, 10)) and len(candidate_ids) < 5050
