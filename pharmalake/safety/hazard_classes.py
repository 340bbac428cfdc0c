"""Predict a recall's hazard class using logistic regression on the tokenized recall reason."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col

from pharmalake.functions.text import decode, null_to_empty, words
from pharmalake.plans.model import intermediate
from pharmalake.sources.landed import recall_reports

HAZARD_CLASSES = ("Class I", "Class II", "Class III")
REASON_COLUMN = "reason_for_recall"

# Always declare all three classes. With two, MLlib would tie the model to its session, which can't be
# serialized to executors once it has observed metrics. A class with no training examples is never predicted.
LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": list(HAZARD_CLASSES)}}

# Feature hashing bounds the model size regardless of vocabulary size.
NUM_FEATURES = 2**14
MAX_ITERATIONS = 25

# L2 penalty, divided by the number of distinct examples so that small training sets give conservative probabilities.
REGULARIZATION_STRENGTH = 5.0


def _with_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="words", outputCol="features"
    )
    return hashing_tf.transform(
        df.withColumn("words", words(null_to_empty(REASON_COLUMN)))
    )


def predict_classes(training_df: DataFrame, recalls: DataFrame) -> DataFrame:
    """Fit a classifier on `training_df` and add `predicted_class` and `confidence` to `recalls`."""
    label = decode(
        "classification", {name: index for index, name in enumerate(HAZARD_CLASSES)}
    )
    examples = (
        training_df.groupBy(REASON_COLUMN, label.alias("label"))
        .count()
        .withMetadata("label", LABEL_METADATA)
    )
    example_count = examples.count()
    if not example_count:
        return recalls.selectExpr(
            "*", "string(NULL) AS predicted_class", "double(NULL) AS confidence"
        )
    classifier = LogisticRegression(
        weightCol="count",
        regParam=REGULARIZATION_STRENGTH / example_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = classifier.fit(_with_features(examples))
    return model.transform(_with_features(recalls)).select(
        *recalls.columns,
        decode("prediction", dict(enumerate(HAZARD_CLASSES))).alias("predicted_class"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


@intermediate(recall_reports)
def predicted_hazard_classes(
    reports: DataFrame, train_before: str = "20240101"
) -> DataFrame:
    """Train on classified recalls reported before `train_before`, and predict the hazard class of all others."""
    recalls = reports.select(
        "recall_number", "report_date", REASON_COLUMN, "classification"
    ).distinct()
    is_before_cutoff = col("report_date").rlike(r"\A[0-9]{8}\z") & (
        col("report_date") < train_before
    )
    is_training = (
        col("classification").isin(*HAZARD_CLASSES) & is_before_cutoff
    ).eqNullSafe(True)
    return predict_classes(recalls.filter(is_training), recalls.filter(~is_training))
