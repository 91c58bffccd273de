"""Models trained on the labelled code dataset. Both use only code features and fit only on the training split."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.operators.analysis.scoring import SAFE, VULNERABLE
from flawmill.operators.relational import LookupTable, union_by_name
from flawmill.sources.files import clean_path
from flawmill.sources.store import StoredTable

DECISION_LIST_SCHEMA = "cue string, predicted_weakness_id string, confidence double"

# Added to every sample, so its rule predicts the most frequent weakness as a fallback when no other cue matches.
_DEFAULT_CUE = ""

# Pseudocount of negative examples per cue, which prevents overconfidence in rare cues.
_SMOOTHING = 3


def filter_split(samples: DataFrame, split: str) -> DataFrame:
    """Return the samples in ``split`` with non-null code."""
    return samples.where((F.col("split") == split) & F.col("code").isNotNull())


def train_vulnerability_model(
    samples: DataFrame, model_dir: str, num_features: int = 1 << 18, max_iter: int = 10
) -> None:
    """Fit a sparse logistic regression on binary features for the identifiers in the code.

    All identifiers are hashed into ``num_features`` buckets, so no vocabulary needs to be collected.
    ``model_dir`` must not exist yet, so a model that is in use is never overwritten.
    """
    labelled = (
        filter_split(samples, "train")
        .where(F.col("label").isin(0, 1))
        .select("code", "label")
    )
    # One neutral sample per class acts as a uniform prior and lets the fit succeed when a class has no samples.
    prior = samples.sparkSession.range(2, numPartitions=1).select(
        F.lit("_").alias("code"), F.col("id").alias("label")
    )
    stages = [
        RegexTokenizer(
            inputCol="code", outputCol="identifiers", pattern=r"\W+", toLowercase=False
        ),
        HashingTF(
            inputCol="identifiers",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LogisticRegression(regParam=0.01, elasticNetParam=1.0, maxIter=max_iter),
    ]
    Pipeline(stages=stages).fit(union_by_name(labelled, prior)).save(
        clean_path(model_dir)
    )


def predict_vulnerability(samples: DataFrame, model_dir: str) -> DataFrame:
    """Add ``vulnerability_prob`` and ``prediction`` using the model saved in ``model_dir``."""
    probability = vector_to_array(F.col("probability"))[1]
    return (
        PipelineModel.load(clean_path(model_dir))
        .transform(samples)
        .select(*samples.columns, probability.alias("vulnerability_prob"))
        .withColumn(
            "prediction",
            F.when(F.col("vulnerability_prob") > 0.5, VULNERABLE).otherwise(SAFE),
        )
    )


def train_weakness_model(samples: DataFrame, model_dir: str) -> None:
    """Train a decision list (Yarowsky, 1994) to predict ``weakness_id`` from code, and save it to ``model_dir``.

    Each identifier predicts the weakness it co-occurs with most, using its smoothed precision as the confidence. The
    model is a table with one row per identifier, so it does not grow with the number of weaknesses.
    """
    cues = filter_split(samples, "train").select(
        F.explode(_extract_cues()).alias("cue"), "weakness_id"
    )
    cooccurrences = cues.groupBy("cue", "weakness_id").count()
    rules = cooccurrences.groupBy("cue").agg(
        F.max(F.struct("count", "weakness_id"))["weakness_id"].alias(
            "predicted_weakness_id"
        ),
        (F.max("count") / (F.sum("count") + _SMOOTHING)).alias("confidence"),
    )
    StoredTable(samples.sparkSession, model_dir, DECISION_LIST_SCHEMA).replace(rules)


def predict_weakness(samples: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``code`` with the best matching rule's weakness and confidence. Other columns must form a unique key."""
    rules = LookupTable(
        StoredTable(samples.sparkSession, model_dir, DECISION_LIST_SCHEMA).read(),
        ["cue"],
    )
    key_cols = samples.drop("code").columns
    best_rule = F.max(F.struct("confidence", "predicted_weakness_id"))
    return (
        rules.attach(samples.select(*key_cols, F.explode(_extract_cues()).alias("cue")))
        .groupBy(*key_cols)
        .agg(
            best_rule["predicted_weakness_id"].alias("predicted_weakness_id"),
            best_rule["confidence"].alias("confidence"),
        )
    )


def _extract_cues() -> Column:
    return F.array_union(F.split("code", r"\W+"), F.lit([_DEFAULT_CUE]))
