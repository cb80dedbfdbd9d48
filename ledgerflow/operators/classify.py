"""Fill in missing categories with a model learned from labelled rows.

A Spark ML pipeline: the statement text, merchant and operation are
tokenized, hashed into a sparse term-frequency vector and fed to a
multinomial naive Bayes model.  Training is a distributed aggregation of
per-label term counts; prediction is a per-row projection.  Labels are the
folded category text, so 'Food ', 'food' and 'FOOD' are one class.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import nfc_fold

log = logging.getLogger(__name__)

# Hashed token space: large enough for statement vocabularies, small enough
# that the weight matrix shipped to executors is half a megabyte per class.
NUM_FEATURES = 1 << 16


@dataclass
class CategorizeResult:
    predictions: DataFrame
    holdout_accuracy: float | None


def _features_text(df: DataFrame) -> DataFrame:
    merchant = F.col("merchant.name") if "merchant" in df.columns else F.lit(None).cast("string")
    parts = [
        F.coalesce(F.col("description"), F.lit("")),
        F.coalesce(merchant, F.lit("")),
        F.concat(F.lit("op_"), F.coalesce(F.col("operation_type"), F.lit("none"))),
        F.concat(F.lit("type_"), F.coalesce(F.col("type"), F.lit("none"))),
        F.concat(F.lit("sign_"), F.when(F.col("amount") < 0, "neg").otherwise("pos")),
    ]
    if "description_raw" in df.columns:
        parts.append(F.coalesce(F.col("description_raw"), F.lit("")))
    return df.withColumn("_text", F.concat_ws(" ", *parts))


def is_holdout(id_col: str = "id"):
    """Rows held out of training: labelled rows whose id ends in '0'."""
    return F.coalesce(F.col(id_col).endswith("0"), F.lit(False))


def categorize_uncategorized(transactions: DataFrame, evaluate: bool = True) -> CategorizeResult:
    """Predict the folded category of uncategorized and holdout rows."""
    labels = (
        transactions.where(F.col("category").isNotNull())
        .select("category").distinct()
        .withColumn("_label", nfc_fold("category"))
    )
    rows = _features_text(transactions).join(labels, "category", "left")
    holdout = F.col("category").isNotNull() & is_holdout()
    train = rows.where(F.col("_label").isNotNull() & ~holdout)
    target = rows.where(F.col("category").isNull() | holdout).withColumn("holdout", holdout)

    indexer = StringIndexer(inputCol="_label", outputCol="_y", handleInvalid="skip")
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}_]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=NUM_FEATURES),
        indexer,
        NaiveBayes(featuresCol="_tf", labelCol="_y", predictionCol="_pred", modelType="multinomial", smoothing=0.5),
    ])
    model = pipeline.fit(train)
    label_names = model.stages[2].labels
    scored = model.stages[1].transform(model.stages[0].transform(target))
    scored = model.stages[3].transform(scored)
    named = IndexToString(inputCol="_pred", outputCol="predicted", labels=label_names).transform(scored)
    predictions = named.select("id", "account_id", "holdout", "predicted", "_label")
    accuracy = None
    if evaluate:
        acc = predictions.where("holdout").agg(F.avg((F.col("predicted") == F.col("_label")).cast("double"))).first()[0]
        accuracy = float(acc) if acc is not None else None
        log.info("category model holdout accuracy: %s", accuracy)
    return CategorizeResult(predictions.drop("_label"), accuracy)
