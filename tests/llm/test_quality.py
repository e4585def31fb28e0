"""Test the label model against known accuracies, and the quality classifier on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    abuse,
    normalize_rows,
    make_edge_case_rows,
    documents,
    junk,
    generate_prose,
)
from tests.support import assert_rows, collect_rows
from tillscope.llm.label_model import LabelModel
from tillscope.llm.quality import QualityClassifier
from tillscope.llm.queries import fit_quality_classifier
from tillscope.sources.tables import read_table


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    true_labels = rng.random(30_000) < 0.7
    accuracies = {"sharp": 0.95, "good": 0.85, "fair": 0.75, "poor": 0.6, "guess": 0.5}
    votes = {
        name: pa.array(
            true_labels == (rng.random(len(true_labels)) < accuracy),
            mask=rng.random(len(true_labels)) < 0.3,
        )
        for name, accuracy in accuracies.items()
    }
    model = LabelModel.fit(
        spark.createDataFrame(pa.table(votes)),
        {name: F.col(name) for name in accuracies},
    )
    assert {
        name: labeller.accuracy for name, labeller in model.labellers.items()
    } == pytest.approx(accuracies, abs=0.02)
    assert model.labellers["sharp"].coverage == pytest.approx(0.7, abs=0.02)
    assert model.prior == pytest.approx(np.log(0.7 / 0.3), abs=0.1)


def test_holdout_predictions_match_human_labels(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = F.xxhash64("text") % 3 == 0
    scores_df = fit_quality_classifier(docs.filter(~is_holdout), sf_dir).score(
        docs.filter(is_holdout)
    )
    scores_by_label = scores_df.join(
        read_table(spark, sf_dir, "labels"), "doc_id"
    ).groupBy("quality", "toxic")
    keep_rates = {
        (quality, toxic): rate
        for quality, toxic, rate in collect_rows(
            scores_by_label.agg(F.avg(F.col("kept").cast("int")))
        )
    }
    assert keep_rates[1, 0] >= 0.99
    assert keep_rates[0, 0] <= 0.02
    assert keep_rates[1, 1] <= 0.1


def test_fits_on_small_sample_and_scores_edge_case_rows(spark):
    clean_rows = [(100 + n, generate_prose(5 + 3 * n, n)) for n in range(120)]
    low_quality_rows = [(300 + n, junk(n)) for n in range(40)]
    rows = make_edge_case_rows() + clean_rows + low_quality_rows
    docs = documents(spark, rows)
    predictions = collect_rows(
        QualityClassifier.fit(docs, sample_rows=100).score(docs), "doc_id", "kept"
    )
    assert_rows(
        [row[:1] for row in predictions], [row[:1] for row in normalize_rows(rows)]
    )
    kept_by_id = dict(predictions)
    assert all(kept_by_id[doc_id] for doc_id in [2, 3, 4, 9, *dict(clean_rows)])
    assert not any(
        kept_by_id[doc_id] for doc_id in [-5, 0, 1, 8, *dict(low_quality_rows)]
    )


@pytest.mark.parametrize(
    "clean, spoiled, abusive",
    [(0, 0, 0), (1, 0, 0), (40, 0, 0), (1, 4, 0), (0, 8, 0), (200, 1, 1)],
)
def test_filters_correctly_regardless_of_class_balance(spark, clean, spoiled, abusive):
    clean_rows = [(n, generate_prose(80 + n, n)) for n in range(clean)]
    bad_texts = [*map(junk, range(spoiled)), *map(abuse, range(500, 500 + abusive))]
    docs = documents(spark, [*clean_rows, *enumerate(bad_texts, 1_000)])
    assert_rows(
        QualityClassifier.fit(docs).drop_rejected(docs), documents(spark, clean_rows)
    )


def test_label_id_collisions_and_single_toxic_keyword_cause_no_false_positives(
    spark, sample_folder
):
    rows = [(n, generate_prose(60, n)) for n in range(90)] + [
        (90, f"{generate_prose(60, 90)} Take out the trash.")
    ]
    docs = documents(spark, rows)
    assert_rows(fit_quality_classifier(docs, sample_folder).drop_rejected(docs), docs)
