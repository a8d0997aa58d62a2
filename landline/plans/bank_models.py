"""Models over the bank tables, trained and applied with Spark ML.

* Fraud-flag classifier: logistic regression predicting the bank's ``is_flagged`` from amount,
  currency, type, channel, merchant category, country and time of the transaction. Rows whose
  ``transaction_id`` hashes into the first 80% of the hash space train the model; the rest are held
  out and scored for the reported area under the ROC curve. Every transaction is scored.
* Spending clusters: k-means (iterative refinement of k centres) over standardised per-customer
  spending, credit and tenure features.

Training runs as distributed Spark ML jobs (tree aggregation of gradients, per-iteration centre
updates); scoring is a per-row projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landline.functions import risk
from landline.session import new_run_dir
from landline.tables import read_table

CATEGORICAL = ["currency", "transaction_type", "channel", "merchant_category", "location_country"]
TRAIN_SHARE_PERCENT = 80
AS_OF = dt.date(2027, 1, 1)


def held_out_flag(transaction_id: str = "transaction_id") -> F.Column:
    """True for rows whose id hashes outside the training 80% of the hash space."""
    return F.pmod(F.xxhash64(F.col(transaction_id)), F.lit(100)) >= TRAIN_SHARE_PERCENT


def transaction_features(transactions: DataFrame) -> DataFrame:
    """Numeric inputs of the classifier; never reads is_flagged, source_file or loaded_at as a feature."""
    amount = F.col("amount")
    return transactions.select(
        "transaction_id",
        F.col("is_flagged").cast("double").alias("label"),
        F.log1p(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.when(amount > 2000, 1.0).otherwise(0.0).alias("above_base_range"),
        F.when(amount.isNull(), 1.0).otherwise(0.0).alias("amount_missing"),
        F.coalesce(F.hour("transaction_date"), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek("transaction_date"), F.lit(0)).cast("double").alias("weekday"),
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in CATEGORICAL],
        held_out_flag().alias("held_out"),
    )


def classifier_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["log_amount", "above_base_range", "amount_missing", "hour", "weekday"] + [f"{c}_oh" for c in CATEGORICAL],
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def train_flag_classifier(transactions: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on labelled training rows; return the model and all rows with their features."""
    feats = transaction_features(transactions)
    train = feats.where(~F.col("held_out") & F.col("label").isNotNull())
    return classifier_pipeline().fit(train), feats


def score_transactions(model: PipelineModel, feats: DataFrame) -> DataFrame:
    scored = model.transform(feats)
    return scored.select(
        "transaction_id", vector_to_array("probability")[1].alias("flag_probability"), "held_out", "label"
    )


def held_out_auc(scored: DataFrame) -> float:
    evaluation = scored.where(F.col("held_out") & F.col("label").isNotNull()).select(
        "label", F.col("flag_probability").alias("rawPrediction")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(evaluation)


def fraud_flag_classifier_job(spark: SparkSession, tables: str) -> DataFrame:
    """Train, save the model, record held-out AUC, and return a score for every transaction."""
    root = new_run_dir(spark, "fraud_flag_classifier")
    feats = transaction_features(read_table(spark, tables, "bank_transactions")).persist()
    try:
        train = feats.where(~F.col("held_out") & F.col("label").isNotNull())
        model = classifier_pipeline().fit(train)
        model.write().overwrite().save(f"{root}/model")
        scored = score_transactions(PipelineModel.load(f"{root}/model"), feats)
        scored.write.parquet(f"{root}/scores")
    finally:
        feats.unpersist()
    scores = spark.read.parquet(f"{root}/scores")
    auc = held_out_auc(scores)
    spark.createDataFrame([("held_out_auc", float(auc))], "metric string, value double").write.parquet(f"{root}/metrics")
    return scores.select("transaction_id", "flag_probability", "held_out")


# ---------------------------------------------------------------------------------------------
# Spending clusters
# ---------------------------------------------------------------------------------------------

CLUSTER_FEATURES = ["total_spent", "transactions", "average_amount", "credit_score", "credit_utilization", "tenure_days"]


def customer_features(customers: DataFrame, transactions: DataFrame, credit: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per distinct customer with spending, credit and tenure features (NULL when unknown)."""
    cust = customers.groupBy("customer_id").agg(F.first("customer_since").alias("customer_since"))
    spend = transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), risk.as_money(risk.money_sum("amount")).alias("total_spent"),
        F.avg("amount").alias("average_amount"),
    )
    cred = credit.groupBy("customer_id").agg(
        F.avg("credit_score").alias("credit_score"),
        F.avg(F.try_divide(F.col("total_credit_used"), F.col("total_credit_limit"))).alias("credit_utilization"),
    )
    j = cust.join(spend, "customer_id", "left").join(cred, "customer_id", "left")
    return j.select(
        "customer_id",
        F.coalesce("total_spent", F.lit(0.0)).alias("total_spent"),
        F.coalesce("transactions", F.lit(0)).cast("double").alias("transactions"),
        F.col("average_amount"), F.col("credit_score").cast("double"), "credit_utilization",
        F.datediff(F.lit(as_of), F.col("customer_since")).cast("double").alias("tenure_days"),
    )


def spending_clusters(features: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """Assign every customer to one of ``k`` k-means segments over standardised features."""
    imputer = Imputer(inputCols=CLUSTER_FEATURES, outputCols=[f"{c}_f" for c in CLUSTER_FEATURES], strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in CLUSTER_FEATURES], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=max_iter)
    model = Pipeline(stages=[imputer, assembler, scaler, km]).fit(features)
    out = model.transform(features)
    return out.select("customer_id", F.col("segment").cast("int"), *CLUSTER_FEATURES)


def customer_spending_clusters_job(spark: SparkSession, tables: str) -> DataFrame:
    """Segment every customer into k-means clusters of spending, credit and tenure features.

    The per-customer features (scans, aggregates, joins) are kept for the job, since the imputer,
    the scaler, k-means and the final assignment each pass over them; the result is written.
    """
    root = new_run_dir(spark, "customer_spending_clusters")
    feats = customer_features(
        read_table(spark, tables, "bank_customers"), read_table(spark, tables, "bank_transactions"),
        read_table(spark, tables, "credit_reports"),
    ).persist()
    try:
        spending_clusters(feats).write.parquet(f"{root}/segments")
    finally:
        feats.unpersist()
    return spark.read.parquet(f"{root}/segments")
