"""Check that approximate and predictive jobs stay within their stated error bounds."""

import math
from collections import defaultdict

from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from pharmalake.payers.benefits import QUANTILES
from pharmalake.payers.queries import plan_markup_quantiles
from pharmalake.quality.statements import render_statement
from pharmalake.safety.hazard_classes import HAZARD_CLASSES, predicted_hazard_classes
from pharmalake.safety.queries import recall_class_model
from pharmalake.sources.landed import recall_reports
from pharmalake.terminology.queries import vocabulary_ndc_coverage
from tests.builders import table
from tests.comparison import to_multiset, collect_multiset

RECALL_COLUMNS = "recall_number report_date reason_for_recall classification"


def test_distinct_counts_are_within_five_percent(spark, rough_dir, rough_database):
    exact = {
        row[0]: row
        for row in rough_database.sql(
            render_statement("exact_vocabulary_ndc_coverage")
        ).fetchall()
    }
    estimates = vocabulary_ndc_coverage(spark, rough_dir).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        row[:3] for row in exact.values()
    )
    for row in estimates:
        for estimate, count in zip(row[3:], exact[row.sab][3:], strict=True):
            assert abs(estimate - count) <= max(0.05 * count, 2)


def test_quantile_rank_error_is_within_one_percent(spark, rough_dir, rough_database):
    markups = defaultdict(list)
    for contract_id, markup in sorted(
        rough_database.sql(render_statement("plan_markups")).fetchall()
    ):
        markups[contract_id].append(markup)
    estimates = plan_markup_quantiles(spark, rough_dir).collect()
    assert {row.contract_id: row.price_count for row in estimates} == {
        key: len(vals) for key, vals in markups.items()
    }
    for row in estimates:
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * row.price_count), 1)
            max_rank = min(
                math.ceil((quantile + 0.01) * row.price_count), row.price_count
            )
            assert row[name] in markups[row.contract_id][min_rank - 1 : max_rank]


def test_hazard_class_accuracy_on_held_out_recalls(spark, small_dir):
    predictions = recall_class_model(spark, small_dir).collect()
    held_out = [
        row
        for row in predictions
        if row.classification in HAZARD_CLASSES and row.reason_for_recall
    ]
    assert len(held_out) >= 40
    assert sum(
        row.predicted_class == row.classification for row in held_out
    ) >= 0.8 * len(held_out)
    assert all(1 / 3 <= row.confidence <= 1 for row in predictions)


def test_predictions_depend_only_on_recall_reason_tokens(spark):
    train = [
        ("1", "20230101", "glass found", "Class I"),
        ("2", "20230101", "label smudged", "Class III"),
    ]
    held_out = [
        ("3", "20240101", "Glass found", "Class III"),
        ("4", "01/02/2023", "GLASS FOUND", "Class II"),
    ]
    predictions = predicted_hazard_classes(
        table(spark, recall_reports, RECALL_COLUMNS, *train, *held_out, *held_out)
    )
    assert predictions.count() == 2
    confidence_counts = predictions.groupBy("predicted_class").agg(
        count_distinct("confidence")
    )
    assert collect_multiset(confidence_counts) == to_multiset([("Class I", 1)])


def test_trains_on_two_classes_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    recalls = [
        ("1", "20230101", "glass", "Class I"),
        ("2", "20230101", "smudge", "Class II"),
        ("3", "", "glass", ""),
    ]
    predictions = predicted_hazard_classes(
        table(spark, recall_reports, RECALL_COLUMNS, *recalls)
    )
    assert collect_multiset(predictions.select("predicted_class")) == to_multiset(
        [("Class I",)]
    )


def test_predictions_with_zero_or_one_training_class(spark):
    null_row = (None, None, None, None)
    for train, expected in (
        ([], (None, None)),
        ([("1", "20230101", None, "Class II")], ("Class II", 1.0)),
    ):
        predictions = predicted_hazard_classes(
            table(spark, recall_reports, RECALL_COLUMNS, *train, null_row)
        )
        assert collect_multiset(predictions) == to_multiset([null_row + expected])
