"""A fraud probability for every cleansed transaction, learned from confirmed dispute outcomes.

Labels are the latest outcome of each disputed payment: CONFIRMED_FRAUD (1)
or NOT_FRAUD (0). Labeled transactions whose TransactionID ends in 0 or 1 are
held out for evaluation; the rest train a logistic regression over one-hot
encoded categories and numeric features.
Features come from the cleansed transaction and its merchant, card and
customer. The pipeline (encoding plus model) is Spark ML, so training and
scoring run distributed on the JVM, and the fitted pipeline is saved.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart import DEFAULT_AS_OF
from cardmart.plans.analytics import confirmed_outcomes
from cardmart.plans.batches import export_day
from cardmart.plans.silver import Silver
from cardmart.sources.feeds import Feeds
from cardmart.sources.tables import fresh_run_root

CATEGORICAL = ["Channel", "Currency", "TransactionType", "SpendCategory", "MerchantCategory", "RiskLevel",
               "MerchantSegment", "CardTier", "CardType", "CardStatus", "AgeGroup", "Gender"]
NUMERIC = ["Amount", "FraudScore", "ScoreMissing", "LogAmount", "DayOfWeek", "LoadLagDays", "CardOwnerMismatch",
           "CardExpired", "Age", "CreditLimit", "AmountToLimit"]


def features(silver: Silver) -> DataFrame:
    """One feature row per cleansed transaction."""
    tx = silver.transactions
    merchants = silver.merchants.select("MerchantID", "MerchantCategory", "RiskLevel", "MerchantSegment")
    cards = silver.cards.select("CardID", F.col("CustomerID").alias("_owner"), "CardTier", "CardType", "CardStatus",
                                "ExpiryDate", "CreditLimit")
    customers = silver.customers.select("CustomerID", "AgeGroup", "Gender", "Age")
    star = tx.join(merchants, "MerchantID", "left").join(cards, "CardID", "left").join(customers, "CustomerID", "left")
    return star.select(
        "TransactionID",
        *[F.coalesce(F.col(c), F.lit("missing")).alias(c) for c in CATEGORICAL],
        F.col("Amount").cast("double").alias("Amount"),
        F.coalesce(F.col("FraudScore").cast("double"), F.lit(-1.0)).alias("FraudScore"),
        F.col("FraudScore").isNull().cast("double").alias("ScoreMissing"),
        F.log1p(F.col("Amount").cast("double")).alias("LogAmount"),
        F.dayofweek("TransactionDate").cast("double").alias("DayOfWeek"),
        F.datediff(export_day(), F.col("TransactionDate")).cast("double").alias("LoadLagDays"),
        F.coalesce((F.col("_owner") != F.col("CustomerID")).cast("double"), F.lit(-1.0)).alias("CardOwnerMismatch"),
        F.coalesce((F.col("ExpiryDate") < F.col("TransactionDate")).cast("double"), F.lit(-1.0)).alias("CardExpired"),
        F.coalesce(F.col("Age").cast("double"), F.lit(-1.0)).alias("Age"),
        F.coalesce(F.col("CreditLimit").cast("double"), F.lit(-1.0)).alias("CreditLimit"),
        F.coalesce(F.col("Amount").cast("double") / F.col("CreditLimit").cast("double"), F.lit(-1.0)).alias("AmountToLimit"),
    )


def is_holdout() -> F.Column:
    return F.substring(F.col("TransactionID"), -1, 1).isin("0", "1")


def fraud_pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORICAL
    ]
    onehot = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                           handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, onehot, assembler, lr])


def stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def train(
    spark: SparkSession, feeds: Feeds, as_of=DEFAULT_AS_OF, model_dir: str | None = None
) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit on the non-holdout labeled transactions and store the fitted pipeline in ``model_dir``.

    Returns the stored model as read back (it carries no training summary,
    which would tie scoring tasks to the session), all features and the
    labeled rows. Both are stored in a new run folder: each encoder and the
    regression read the labeled rows again, and scoring reads all features.
    """
    root = fresh_run_root(spark, "fraud_model")
    feats = stored(features(Silver(feeds, as_of)), f"{root}/features")
    labels = confirmed_outcomes(feeds).select("TransactionID", F.col("Confirmed").cast("double").alias("label"))
    labeled = stored(feats.join(labels, "TransactionID"), f"{root}/labeled")
    path = model_dir or f"{root}/model"
    fraud_pipeline().fit(labeled.filter(~is_holdout())).write().overwrite().save(path)
    return PipelineModel.load(path), feats, labeled


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    scored = model.transform(feats)
    return scored.select("TransactionID", vector_to_array("probability")[1].alias("FraudProbability"))


def holdout_auc(model: PipelineModel, labeled: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return float(evaluator.evaluate(model.transform(labeled.filter(is_holdout()))))


def fraud_score_model(
    spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, model_dir: str | None = None
) -> DataFrame:
    """Train on confirmed dispute outcomes, store the model, and score every cleansed transaction.

    Scoring uses the model as stored.
    """
    model, feats, _ = train(spark, Feeds(spark, feed_dir), as_of, model_dir)
    return score(model, feats)
