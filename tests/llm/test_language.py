import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeloom.llm.gru import PAD, Network
from tapeloom.llm.language import (
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from tapeloom.llm.queries import is_held_out, language_id, read_text_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {"north": "ska vö rth ulf bj ørn", "south": "la mi na ço ia pe"}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    north, south = (
        documents(spark, [generate_text(rng, 30, syllables) for _ in range(40)], lang)
        for lang, syllables in SYLLABLES.items()
    )
    return north.union(south).union(documents(spark, EDGE_CASE_TEXTS, None)).coalesce(2)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, steps_per_language=20)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *(param.astype(np.float64) for param in Network.initial(3, 4, rng))
    )
    codes = rng.integers(2, size=(6, 5)).astype(np.uint8)
    labels = rng.integers(4, size=5)
    codes[4:, 0] = PAD
    _, gradients = network.gradients(codes, labels)
    for i, gradient in enumerate(gradients):
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        net_plus, net_minus = (
            network._replace(**{network._fields[i]: network[i] + step})
            for step in (perturbation, -perturbation)
        )
        loss_diff = (
            net_plus.gradients(codes, labels)[0] - net_minus.gradients(codes, labels)[0]
        )
        assert loss_diff / 2 == pytest.approx(np.sum(gradient * perturbation), rel=1e-5)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_text_table(spark, sample_dir, "documents")
    masked_df = docs.withColumn(
        "lang", F.when(is_held_out(), "hidden").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = language_id(spark, str(tmp_path)).join(docs, "doc_id").collect()
    assert len(predictions) == docs.count()
    assert all(0 <= row.score <= 1 and row.lang_pred != "hidden" for row in predictions)
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.97
    )


def test_score_reflects_entire_document(spark, model):
    rng = random.Random(2)
    north, south = (
        generate_text(rng, 60_000, syllables).encode()
        for syllables in SYLLABLES.values()
    )
    text = (north[:100_000] + south[:300_000]).decode(errors="ignore")
    row = with_language(documents(spark, [text]), model).first()
    assert (row.lang_pred, row.score) == ("south", pytest.approx(0.75, abs=0.03))


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "score", "fields"
    )
    for row in with_language(docs, model).collect():
        has_letter = any(char.isalpha() for char in row.text or "")
        assert (row.lang_pred in SYLLABLES, row.score >= 0.5) == (
            has_letter,
            has_letter,
        )
        assert row.fields == "mine"


def test_filter_returns_passing_rows_unchanged(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [None, "123", "lamina pela çoia"]), "language", "score"
    )
    assert (
        filter_by_language_score(docs.union(docs), model).collect()
        == docs.collect()[2:] * 2
    )


def test_model_is_independent_of_partitioning(labelled, model):
    refitted = fit_language_model(labelled.repartition(5), steps_per_language=20)
    assert all(map(np.array_equal, refitted.network, model.network))


def test_learns_rare_language_despite_class_imbalance(spark):
    rng = random.Random(3)
    north = documents(
        spark,
        [generate_text(rng, 10, SYLLABLES["north"]) for _ in range(2000)],
        "north",
    )
    south = documents(
        spark, [generate_text(rng, 30, SYLLABLES["south"]) for _ in range(3)], "south"
    )
    model = fit_language_model(
        north.union(south), rows_per_language=10, steps_per_language=20
    )
    assert (
        with_language(north.union(south), model).filter("lang != lang_pred").isEmpty()
    )


def test_handles_unlabelled_and_empty_input(spark):
    unlabelled = documents(spark, ["some text"], None)
    model = fit_language_model(unlabelled)
    assert with_language(unlabelled, model).select("lang_pred", "score").first() == (
        "und",
        0,
    )
    assert with_language(documents(spark, []), model).collect() == []
