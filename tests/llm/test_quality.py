"""Test the quality classifier's held-out accuracy and optimality conditions."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starcask.llm import quality
from starcask.llm.documents import read_table
from starcask.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    generate_random_text,
    collect_by_doc_id,
    documents,
    get_physical_plan,
    with_colliding_columns,
    write_corpus,
)
from tests.tables import make_df

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    # Every third text is deliberately corrupted.
    texts = [
        generate_random_text(rng, 40).replace(" ", " " if doc_id % 3 else "!! ")
        for doc_id in range(90)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (4, 1), (500, 0)]
    return documents(spark, texts), make_df(
        spark, LABEL_SCHEMA, labels + edge_case_labels
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    labels = read_table(spark, data_dir, "labels")
    scored = quality_scores(spark, data_dir).cache()
    held_out_by_class = (
        scored.filter("held_out").join(labels, "doc_id").groupBy("quality")
    )
    recalls = held_out_by_class.agg(F.expr("avg(int(predicted = quality))")).collect()
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)

    flipped_labels = labels.join(scored, "doc_id").selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    texts = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    flipped_dir = write_corpus(
        tmp_path, documents=texts, labels=flipped_labels.toArrow()
    )
    assert collect_by_doc_id(
        quality_scores(spark, flipped_dir), "score"
    ) == collect_by_doc_id(scored, "score")
    scored.unpersist()


def test_log_count_ratios_match_hand_calculated_values():
    vectors = [(np.array(features), None) for features in ([0, 1], [0], [1, 2])]
    ratios = quality.log_count_ratios(vectors, np.array([True, True, False]))
    expected = np.log(np.array([3, 2, 1]) / 6 / (np.array([1, 2, 2]) / 5))
    assert ratios[:4] == pytest.approx([*expected, 0], abs=1e-6)


def test_coordinate_descent_minimizes_hinge_loss(monkeypatch):
    monkeypatch.setattr(quality, "_TOLERANCE", 1e-9)
    monkeypatch.setattr(quality, "_MAX_EPOCHS", 5_000)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 3))
    is_positive = points @ [1, -2, 0.5] + rng.normal(size=40) > 0.3
    weights, bias = quality.minimize_hinge_loss(
        [(np.arange(3), row) for row in points], is_positive, 0.7
    )

    def compute_loss(params):
        margins = np.where(is_positive, 1, -1) * (points @ params[:3] + params[3])
        return params @ params / 2 + 0.7 * np.maximum(1 - margins, 0).sum()

    solution = np.append(weights[:3], bias)
    assert all(
        compute_loss(solution) <= compute_loss(solution + step)
        for step in rng.normal(0, 0.01, (500, 4))
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, examples):
    docs, labels = examples
    model = quality.fit_quality_model(
        with_colliding_columns(docs.union(docs), "quality"), labels
    )
    long_text = generate_random_text(random.Random(3), 200_000)
    texts = [
        long_text,
        long_text + " w1!! w2!! w33!! w444!! w5555!!",
        "w1!! w22!! w333!!",
        *EDGE_CASE_TEXTS,
    ]
    scored = quality.score_quality(
        with_colliding_columns(documents(spark, texts), "score"), model
    )
    scores = collect_by_doc_id(scored, "score")
    assert (
        scores[0] > scores[1] and scores[0] > 0.5 > scores[2] and scores[3] == scores[4]
    )
    assert all(0 <= score <= 1 for score in scores)
    assert_passed_through(scored)
    assert quality.score_quality(docs.limit(0), model).count() == 0
    null_id_docs = make_df(spark, "doc_id long, text string", [(None, texts[2])] * 2)
    assert [
        row.score for row in quality.score_quality(null_id_docs, model).collect()
    ] == [scores[2]] * 2
    assert "Exchange" not in get_physical_plan(
        quality.score_quality(null_id_docs, model)
    )


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_class_prior_when_a_class_is_missing(
    spark, examples, labels, share
):
    model = quality.fit_quality_model(examples[0], make_df(spark, LABEL_SCHEMA, labels))
    assert collect_by_doc_id(
        quality.score_quality(examples[0], model), "score"
    ) == pytest.approx([share] * 90)


def test_training_sample_respects_row_and_feature_limits(examples):
    assert len(quality._sample_training_data(*examples, "quality", 20, 10**6)[0]) == 20
    vectors, _ = quality._sample_training_data(*examples, "quality", 20, 1_000)
    assert 800 < sum(len(features) for features, _ in vectors) <= 1_000


def test_duplicate_ids_do_not_skew_training_sample(examples):
    docs, labels = examples
    first_doc = docs.orderBy(F.xxhash64("doc_id")).limit(1)
    duplicates = first_doc.withColumn("copy", F.expr("explode(sequence(1, 45))")).drop(
        "copy"
    )
    baseline_model, model_with_duplicates = (
        quality.fit_quality_model(df, labels, max_rows=30)
        for df in (docs, docs.union(duplicates))
    )
    assert baseline_model.weights.any() and np.array_equal(
        baseline_model.weights, model_with_duplicates.weights
    )
