"""Win forecasting for open proposals with Spark MLlib.

A logistic regression is trained on closed proposals (status exactly ``Won`` or
``Lost``) and scores the open ones (``Negotiating``, ``Sent``, ``Draft``). Features:

* the customer's industry (one-hot; unseen or NULL industries get their own slot),
* size of the quote: log of the quoted price, units quoted, log of the price per unit,
* the customer's track record: closed proposals and smoothed win rate over proposals
  created on earlier days, so a row sees neither its own outcome nor later ones.

Everything is distributed: the history is summed per customer and day before it is
accumulated and joined back, and MLlib fits the model with distributed gradient steps
over the partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLOSED = ("Won", "Lost")
OPEN = ("Negotiating", "Sent", "Draft")
# Prior strength of the smoothed customer win rate (pseudo-proposals at the overall rate).
PRIOR_WEIGHT = 5.0

NUMERIC_FEATURES = ["log_price", "units", "log_unit_price", "customer_closed", "customer_win_rate"]


def _base(proposals: DataFrame, customers: DataFrame) -> DataFrame:
    cust = customers.select("customer_id", F.coalesce("industry", F.lit("(none)")).alias("industry"))
    price = F.coalesce(F.col("quoted_price").cast("double"), F.lit(0.0))
    units = F.coalesce(F.col("units_quoted").cast("double"), F.lit(0.0))
    return (
        proposals.join(cust, "customer_id", "left")
        .select(
            "proposal_id", "customer_id", "created_date", "status", "quoted_price",
            F.coalesce("industry", F.lit("(none)")).alias("industry"),
            F.log1p(F.greatest(price, F.lit(0.0))).alias("log_price"),
            units.alias("units"),
            F.log1p(F.greatest(F.when(units > 0, price / units).otherwise(price), F.lit(0.0))).alias("log_unit_price"),
            F.when(F.col("status") == F.lit("Won"), 1.0).when(F.col("status") == F.lit("Lost"), 0.0).alias("label"),
        )
    )


def with_history(rows: DataFrame) -> DataFrame:
    """Add the customer's closed count and smoothed win rate over proposals of earlier days.

    Undated proposals count as the earliest. Rows without a customer have no history.
    """
    overall = rows.agg(F.avg("label")).first()[0]
    daily = rows.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "created_date").agg(
        F.count("label").alias("_closed"), F.sum("label").alias("_won")
    )
    earlier = (
        Window.partitionBy("customer_id").orderBy(F.col("created_date").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = daily.select(
        F.col("customer_id").alias("_customer"), F.col("created_date").alias("_day"),
        F.sum("_closed").over(earlier).alias("_n"), F.sum("_won").over(earlier).alias("_wins"),
    )
    same_day = (F.col("customer_id") == F.col("_customer")) & F.col("created_date").eqNullSafe(F.col("_day"))
    joined = rows.join(history, same_day, "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    wins = F.coalesce(F.col("_wins"), F.lit(0.0))
    prior = F.lit(0.5 if overall is None else float(overall))
    return joined.select(
        *rows.columns,
        n.cast("double").alias("customer_closed"),
        ((wins + F.lit(PRIOR_WEIGHT) * prior) / (n + F.lit(PRIOR_WEIGHT))).alias("customer_win_rate"),
    )


def feature_rows(proposals: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per proposal with the model's raw features and label (NULL when open)."""
    return with_history(_base(proposals, customers))


def win_model(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    """Feature encoding and logistic regression as one MLlib pipeline."""
    indexer = StringIndexer(inputCol="industry", outputCol="industry_ix", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["industry_ix"], outputCols=["industry_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["industry_vec", *NUMERIC_FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def fit_win_model(features: DataFrame, **params) -> PipelineModel:
    return win_model(**params).fit(features.filter(F.col("label").isNotNull()))


def held_out_auc(features: DataFrame, fraction: float = 0.2) -> float:
    """Area under the ROC curve on the latest ``fraction`` of the dated closed proposals.

    The model learns from the earlier ones only, as it would in a real forecast.
    """
    closed = features.filter(F.col("label").isNotNull())
    day = F.unix_date("created_date")
    cut = closed.agg(F.percentile_approx(day, 1 - fraction)).first()[0]
    train, test = closed.filter(day < F.lit(cut)), closed.filter(day >= F.lit(cut))
    model = win_model().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(test))


def forecast_open_proposals(proposals: DataFrame, customers: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Win probability of every open proposal, with the expected value of its quote."""
    from fleetlens.session import checkpoint_dir

    checkpoint_dir(proposals.sparkSession)
    # Fitting reads the features several times (indexer, regression, scoring); a
    # checkpoint to the shared folder computes the joins once and cuts the lineage.
    features = feature_rows(proposals, customers).checkpoint(eager=True)
    model = fit_win_model(features)
    scored = model.transform(features.filter(F.col("status").isin(*OPEN)))
    p = vector_to_array("probability")[1]
    return scored.select(
        "proposal_id", "customer_id", "industry", "status", "quoted_price",
        p.alias("win_probability"),
        (p >= F.lit(threshold)).alias("predicted_won"),
        (F.coalesce(F.col("quoted_price").cast("double"), F.lit(0.0)) * p).alias("expected_value"),
    )
