"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The labelled sample is split into folds. Each example's features come from an out-of-fold lexicon, so lexicon
matches during training are representative of unseen text. The last fold is also held out from tree training and
is used to calibrate the predictions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from pharmalake.functions.text import null_to_empty
from pharmalake.llm.arrays import configure_arrow_batch_size, make_text_udf
from pharmalake.llm.toxic_features import FEATURES, Lexicon, extract_dense_features
from pharmalake.llm.toxic_lexicon import ALL_FOLDS, NUM_FOLDS, fit_lexicon
from pharmalake.sources.constants import constant_rows
from pharmalake.storage.scratch import temporary_tables

CALIBRATION_FOLD = NUM_FOLDS - 1
# The isotonic curve has flat segments. Blend in this fraction of the uncalibrated score to break ties within them.
TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """The model returned by `fit_toxicity`. If the training data lacks either class, only `base_rate` is set."""

    base_rate: float
    lexicon: Broadcast | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs_df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each row's full `text` is toxic, keeping all rows and columns, without a shuffle.

        An existing column named by `output_col` is replaced. Null text is scored as empty text, whose features are 0.
        """
        if self.trees is None:
            return docs_df.withColumn(output_col, lit(self.base_rate))
        features = _build_feature_vector(self.lexicon, lit(ALL_FOLDS))
        features_df = docs_df.drop(output_col).select(
            struct("*").alias("row"), features.alias("features")
        )
        scored_df = self.calibration.transform(
            _predict_uncalibrated(self.trees, features_df)
        )
        score = (1 - TIE_BREAK) * col("calibrated") + TIE_BREAK * col("uncalibrated")
        return scored_df.select("row.*", score.alias(output_col))


def _build_feature_vector(lexicon: Broadcast, version: Column) -> Column:
    def compute_features(texts: pa.Array, versions: pa.Array) -> pa.Array:
        matrix = extract_dense_features(
            texts, Lexicon(*lexicon.value), versions.to_numpy()
        )
        return pa.ListArray.from_arrays(
            np.arange(0, matrix.size + 1, len(FEATURES), np.int32), matrix.ravel()
        )

    return array_to_vector(
        make_text_udf(compute_features, "array<double>")("text", version)
    )


def _predict_uncalibrated(
    gbt_model: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "uncalibrated", vector_to_array("probability")[1]
    )


def _sample_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, sample_size: int
) -> DataFrame:
    """Sample and deduplicate up to `sample_size` texts per class, weighted to restore the class distribution."""
    labels_df = labels_df.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    class_counts = dict(labels_df.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        sample_df = (
            labels_df.filter(col("label") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(sample_size)
        )
        return sample_df.withColumn(
            "weight", lit(max(1.0, class_counts.get(label, 0) / sample_size))
        )

    return (
        docs_df.select("doc_id", null_to_empty("text").alias("text"))
        .join(broadcast(sample_class(0).union(sample_class(1))), "doc_id")
        .select(
            "text",
            "label",
            "weight",
            pmod(xxhash64("text"), lit(NUM_FOLDS)).alias("fold"),
        )
        .distinct()
    )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_size: int = 10_000,
    max_terms: int = 20_000,
    n_trees: int = 16,
) -> ToxicityModel:
    """Train on the `text` of documents whose `doc_id` has `toxic` 0 or 1 in `labels_df`. Other rows are ignored.

    At most `sample_size` documents per class are sampled by a hash of `doc_id`, and the lexicon holds at most
    `max_terms` terms. These two limits bound all data that is broadcast or collected. Other columns are ignored.
    """
    spark = docs_df.sparkSession
    configure_arrow_batch_size(spark)
    with temporary_tables(spark) as checkpoint:
        examples_df = checkpoint(
            _sample_training_examples(docs_df, labels_df, sample_size)
        )
        is_train = col("fold") != CALIBRATION_FOLD
        toxic_rate = F.sum(col("label") * col("weight")) / F.sum("weight")
        base_rate, n_classes = examples_df.agg(
            toxic_rate, count_distinct(when(is_train, col("label")))
        ).head()
        if n_classes < 2:
            return ToxicityModel(base_rate or 0.0)

        lexicon = spark.sparkContext.broadcast(
            tuple(fit_lexicon(examples_df, max_terms, checkpoint))
        )
        features_df = examples_df.select(
            "label",
            "weight",
            "fold",
            _build_feature_vector(lexicon, col("fold")).alias("features"),
        )
        # Use a single partition: a bounded sample with few features is too small to benefit from parallelism.
        features_df = (
            checkpoint(features_df)
            .coalesce(1)
            .sortWithinPartitions("features", "label")
        )
        gbt = GBTClassifier(
            weightCol="weight",
            maxIter=n_trees,
            maxDepth=3,
            stepSize=0.3,
            maxBins=256,
            minInstancesPerNode=3,
            seed=0,
        )
        gbt_model = gbt.fit(features_df.filter(is_train))
        return ToxicityModel(
            base_rate,
            lexicon,
            gbt_model,
            _fit_calibration(
                _predict_uncalibrated(gbt_model, features_df.filter(~is_train))
            ),
        )


def _fit_calibration(scored_df: DataFrame) -> IsotonicRegressionModel:
    """Fit the isotonic curve, adding endpoints so it spans 0 to 1 even if the fold is empty or lacks a class."""
    endpoints = [(0.0, 0, 1.0), (1.0, 1, 1.0)]
    endpoints_df = constant_rows(
        scored_df.sparkSession,
        endpoints,
        "uncalibrated double, label int, weight double",
    )
    isotonic = IsotonicRegression(
        featuresCol="uncalibrated", weightCol="weight", predictionCol="calibrated"
    )
    return isotonic.fit(scored_df.select(endpoints_df.columns).union(endpoints_df))
