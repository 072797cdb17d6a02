"""The fraud model: holdout quality, coverage of every cleansed transaction, repeatability."""

from pyspark.sql import functions as F

from cardmart.plans import model as M
from cardmart.plans.silver import Silver
from cardmart.sources.feeds import Feeds


def test_fraud_model_quality_and_coverage(spark, sf01, tmp_path):
    feeds = Feeds(spark, sf01)
    model, feats, labeled = M.train(spark, feeds, model_dir=str(tmp_path / "trained"))
    assert M.holdout_auc(model, labeled) >= 0.72
    scores = M.fraud_score_model(spark, sf01, model_dir=str(tmp_path / "model"))
    silver = Silver(feeds).transactions
    assert scores.count() == silver.count() == scores.select("TransactionID").distinct().count()
    assert scores.filter((F.col("FraudProbability") < 0) | (F.col("FraudProbability") > 1)
                         | F.col("FraudProbability").isNull()).count() == 0
    again = M.fraud_score_model(spark, sf01, model_dir=str(tmp_path / "model2"))
    diff = scores.alias("a").join(again.alias("b"), "TransactionID").filter(
        F.abs(F.col("a.FraudProbability") - F.col("b.FraudProbability")) > 1e-9
    )
    assert diff.count() == 0


def test_features_are_joined_once(spark, sf001):
    """Training and scoring read stored rows instead of joining the feeds for every encoder."""
    _, feats, labeled = M.train(spark, Feeds(spark, sf001))
    assert all("/features/" in f for f in feats.inputFiles()) and all("/labeled/" in f for f in labeled.inputFiles())
