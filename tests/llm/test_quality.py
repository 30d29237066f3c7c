import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from classmill.llm import quality
from classmill.llm.ordinal import OrdinalModel, fit_ordinal
from classmill.llm.quality import grade_documents, train_quality_model
from classmill.llm.queries import quality_grades
from classmill.sources.datasets import read_table
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

RATINGS_SCHEMA = "doc_id bigint, grade double"

# Synthetic marker words that determine a text's grade in these tests.
GRADE_MARKERS = {1: "rubbish", 3: "soso", 5: ""}


@pytest.fixture(scope="module")
def rated(spark):
    grades = [(1, 3, 5, 5)[doc_id % 4] for doc_id in range(400)]
    rows = [
        (doc_id, f"{generate_text(60, doc_id)} {GRADE_MARKERS[grade]}", grade)
        for doc_id, grade in enumerate(grades)
    ]
    return create_df(spark, "doc_id bigint, text string, grade int", rows)


@pytest.fixture(scope="module")
def model(rated):
    return train_quality_model(rated, rated.filter("doc_id < 300"))


def test_fit_minimizes_objective_and_recovers_true_parameters():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 60)) < 0.3
    weights = np.array([2.0, -1.5, 1.0, *[0.0] * 57])
    grades = np.searchsorted(
        [-1.0, 0.5, 2.0], features @ weights + rng.logistic(size=6000)
    )
    fitted = fit_ordinal(
        np.nonzero(features)[1], features.sum(axis=1), grades, l1=30, l2=0
    )
    fitted_params = np.concatenate(
        [fitted.thresholds, np.bincount(fitted.features, fitted.weights, 60)]
    )
    assert fitted_params == pytest.approx([-1.0, 0.5, 2.0, *weights], abs=0.25)
    assert len(fitted.features) < 20

    def objective(params):
        tail_probs = 1 / (
            1
            + np.exp(
                np.array([-np.inf, *params[:3], np.inf])
                - (features @ params[3:])[:, None]
            )
        )
        return (
            -np.log(-np.diff(tail_probs)[np.arange(6000), grades]).sum()
            + 30 * abs(params[3:]).sum()
        )

    assert all(
        objective(fitted_params + step) > objective(fitted_params)
        for step in 0.01 * np.vstack([np.eye(63), -np.eye(63)])
    )


def test_predicts_grades_of_held_out_documents(rated, model):
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )
    held_out = rated.filter("doc_id >= 300")
    for min_grade in (0, 2, 5, 6):
        for row in (
            grade_documents(held_out, model, min_grade)
            .join(held_out, "doc_id")
            .collect()
        ):
            assert (row.expected_grade, row.kept) == (
                pytest.approx(row.grade, abs=0.5),
                row.grade >= min_grade,
            )


def test_last_word_of_long_text_affects_grade(spark, model):
    graded = grade_documents(
        documents(spark, [(1, LONG_TEXT), (2, f"{LONG_TEXT} rubbish")]), model, 5
    )
    clean_grade, junk_grade = (
        row.expected_grade for row in sorted(graded.drop("doc").collect())
    )
    assert junk_grade < clean_grade - 2


def test_keep_rates_on_held_out_standard_documents(spark, data_dir, tmp_path):
    labels = read_table(spark, data_dir, "labels")
    labels.filter("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = quality_grades(spark, str(tmp_path)).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    category = expr(
        "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END"
    )
    keep_rates = dict(
        predictions.groupBy(category).agg(avg(col("kept").cast("int"))).collect()
    )
    assert (
        keep_rates["clean"] > 0.95
        and keep_rates["junk"] < 0.1
        and keep_rates["toxic"] < 0.5
    )


def test_rejects_single_insult_when_most_toxic_examples_have_many(spark, tmp_path):
    # Synthetic placeholders for toxic words.
    insults = [f"{i}rude" for i in range(8)]
    texts = [generate_text(60, doc_id) for doc_id in range(600)]
    texts[:100] = [text.replace(" ", "$$$ ") for text in texts[:100]]
    for doc_id in range(100, 300):
        texts[doc_id] += " " + " ".join(
            insults[(doc_id // 8 + offset) % 8] for offset in range(1 + doc_id % 8)
        )
    unlabelled = [
        *(f"{generate_text(60, 700)} {insult}" for insult in insults),
        generate_text(60, 700),
    ]
    documents(spark, enumerate(texts + unlabelled)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id >= 100), int(100 <= doc_id < 300)) for doc_id in range(600)
    ]
    create_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted_rows(
        quality_grades(spark, str(tmp_path))
        .filter("doc_id >= 600 AND kept")
        .select("doc_id")
    ) == [(608,)]


@pytest.mark.parametrize(
    ("bound", "most_rows"), [({"max_ratings": 50}, 50), ({"max_features": 1000}, 20)]
)
def test_training_sample_is_bounded_and_deterministic(
    rated, monkeypatch, bound, most_rows
):
    def make_stub_model(features, grades):
        return OrdinalModel(grades, [], features.tolist(), [])

    monkeypatch.setattr(
        quality,
        "fit_ordinal",
        lambda features, _, grades, l1: make_stub_model(features, grades),
    )
    first, second = (
        train_quality_model(docs, rated, **bound)
        for docs in (rated, rated.repartition(3))
    )
    assert (
        np.array_equal(first.features, second.features)
        and most_rows / 2 < len(first.grades) <= most_rows
    )


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    edge_case_ratings = [
        (1, 0),
        (1, 0),
        (2, 0),
        (4, 1),
        (4, 0),
        (6, 1),
        (None, 0),
        (3, None),
        (3, float("nan")),
        (77, 9),
    ]
    fitted = train_quality_model(
        odd_docs, create_df(spark, RATINGS_SCHEMA, edge_case_ratings)
    )
    assert fitted.grades.tolist() == [0, 1]
    rows = grade_documents(odd_docs, fitted, 1).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 < row.tail_probability < 1 for row in rows
    )
    assert len({row.tail_probability for row in rows if row.doc_id in (1, 2)}) == 1
    assert grade_documents(no_docs, fitted, 1).isEmpty()


@pytest.mark.parametrize(
    ("ratings", "result"), [([], (None, None, True)), ([(4, 2)], (2.0, 1.0, True))]
)
def test_keeps_all_documents_with_fewer_than_two_distinct_grades(
    spark, odd_docs, ratings, result
):
    graded = grade_documents(
        odd_docs,
        train_quality_model(odd_docs, create_df(spark, RATINGS_SCHEMA, ratings)),
        2,
    )
    assert collect_sorted_rows(graded.drop("doc", "doc_id")) == [result] * len(
        EDGE_CASE_ROWS
    )
