import random
from collections import Counter

import pytest

import corpus_pipeline
from tapeloom.llm.queries import read_text_table
from tapeloom.workspace import get_latest_run_folder
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_produces_expected_output(spark, tmp_path, out_dir):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 150) for _ in range(30)]
    passage = generate_text(rng, 60)
    prefixes = [generate_text(rng, 100), generate_text(rng, 100)]
    texts_to_drop = [
        "12345",
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 2),
        passage,
    ]
    docs = documents(
        spark,
        [*clean_texts, *(f"{text} {passage}" for text in prefixes), *texts_to_drop],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path), out_dir).collect()

    run_dir = get_latest_run_folder(spark, out_dir)
    stage_dfs = [
        spark.read.parquet(f"{run_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    schema = read_text_table(spark, str(tmp_path), "documents").schema
    assert all(df.schema == schema for df in stage_dfs)
    language_filtered, doc_deduped, passage_deduped = map(by_id, stage_dfs[:3])
    assert set(language_filtered) == set(range(36)) - {32}
    assert set(doc_deduped) == set(language_filtered) - {33, 34}
    expected = {
        doc_id: (text, len(text))
        for doc_id, text in enumerate([*clean_texts, *prefixes])
    }
    assert {
        doc_id: (row.text, row.n_chars) for doc_id, row in passage_deduped.items()
    } == expected
    mixed = stage_dfs[3].collect()
    assert (
        all(row == passage_deduped[row.doc_id] for row in mixed)
        and 45 <= len(mixed) <= 51
    )
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, name, stage):
    rows = [
        (None,) * 5,
        (None, "no id", "en", "s", 5),
        *[(99, "said twice", "en", None, 10)] * 2,
    ]
    edge_case_df = (
        documents(spark, EDGE_CASE_TEXTS)
        .union(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
        .coalesce(2)
    )
    docs = with_conflicting_columns(
        edge_case_df,
        "row",
        "n_words",
        "n_removed",
        "score",
        "copies",
        "shard",
        "n_tokens",
    )
    result = stage(spark, docs, "")
    actual = result.collect()
    assert actual
    if name != "length_packing":
        assert result.dtypes == docs.dtypes and set(actual) <= set(docs.collect())
    assert stage(spark, docs.limit(0), "").collect() == []
