"""A fraud score for payments, learned from the labelled feed with Spark ML.

Features are built with built-in expressions and Spark ML stages, so training and
scoring run distributed: the amount (log-scaled, with a missing flag), the hour of day
from ``step``, and hashed codes of category, gender, age and merchant, so that no list of
merchants is gathered anywhere and unseen ones are scored too. A logistic regression gives
the score; its fit is deterministic for the same input.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.shares import shared_out

CATEGORICAL = ["category", "gender", "age", "merchant"]

# Places for the hashed codes; two codes that share one share a weight.
CODE_PLACES = 1 << 12


def model_features(feed: DataFrame) -> DataFrame:
    """Numeric features derived from feed columns; text columns are kept for encoding."""
    amount = F.when(F.abs("amount") < float("inf"), F.col("amount"))
    return feed.select(
        "*",
        F.log1p(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0))).alias("_log_amount"),
        F.coalesce(amount, F.lit(0.0)).alias("_amount"),
        amount.isNull().cast("double").alias("_amount_missing"),
        (F.coalesce(amount, F.lit(0.0)) <= 0).cast("double").alias("_amount_nonpositive"),
        (F.pmod(F.coalesce(F.col("step"), F.lit(0)), F.lit(24))).cast("double").alias("_hour"),
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(f"_{c}") for c in CATEGORICAL],
    )


def fraud_pipeline(reg_param: float = 0.001, max_iter: int = 100) -> Pipeline:
    codes = FeatureHasher(inputCols=[f"_{c}" for c in CATEGORICAL], outputCol="_codes", numFeatures=CODE_PLACES)
    assembler = VectorAssembler(
        inputCols=["_log_amount", "_amount", "_amount_missing", "_amount_nonpositive", "_hour", "_codes"],
        outputCol="_features",
    )
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_prob",
                            rawPredictionCol="_raw", predictionCol="_pred",
                            regParam=reg_param, maxIter=max_iter, standardization=True)
    return Pipeline(stages=[codes, assembler, lr])


def train_fraud_model(training: DataFrame) -> PipelineModel:
    """Fit on rows with a non-null ``fraud`` label.

    The fit reads all features again in every iteration, and they are many times larger than the
    stored rows. So the rows are dealt out in shares of bounded length, each in ``seq`` order,
    which also gives the same sums however the table's files are cut.
    """
    used = training.filter(F.col("fraud").isNotNull()).select("seq", "step", "amount", "fraud", *CATEGORICAL)
    labelled = model_features(shared_out(used).sortWithinPartitions("seq")).withColumn(
        "_label", F.col("fraud").cast("double")
    )
    return fraud_pipeline().fit(labelled)


def score_payments(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(seq, fraud_score) with fraud_score the modelled probability of fraud, in [0, 1]."""
    scored = model.transform(model_features(rows))
    return scored.select("seq", vector_to_array("_prob")[1].alias("fraud_score"))


def held_out(feed: DataFrame, modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) split: held-out rows have seq divisible by ``modulus``."""
    test = F.pmod(F.col("seq"), F.lit(modulus)) == 0
    return feed.filter(~test), feed.filter(test)
