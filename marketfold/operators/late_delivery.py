"""How likely an order is to arrive late, from what is known at purchase."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.session import new_folder

HOLDOUT_DAYS = 179
PLACES = ["customer_state", "seller_state"]
NUMBERS = ["promised_days", "log_promised_days", "n_lines", "n_sellers", "freight", "same_state", "weekend"]


def purchase_features(orders: DataFrame, customers: DataFrame, lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """What is known of each order when it is placed: the promised days, its lines,
    and the states it travels between. Orders without lines get zeros."""
    states = sellers.select("seller_id", F.upper("seller_state").alias("seller_state"))
    parcels = lines.groupBy("order_id", "seller_id").agg(F.count("*").alias("n"), F.sum("freight_value").alias("freight"))
    contents = (
        parcels.join(states, "seller_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum("n").alias("n_lines"),
            F.count("*").alias("n_sellers"),
            F.sum("freight").cast("double").alias("freight"),
            F.min("seller_state").alias("seller_state"),
        )
    )
    places = customers.select("customer_id", F.upper("customer_state").alias("customer_state"))
    promised = F.datediff(F.col("order_estimated_delivery_date").cast("date"), F.col("order_purchase_timestamp").cast("date"))
    return (
        orders.select(
            "order_id",
            "customer_id",
            "order_purchase_timestamp",
            promised.alias("promised_days"),
            F.log1p(F.greatest(promised, F.lit(0))).alias("log_promised_days"),
            F.dayofweek("order_purchase_timestamp").isin(1, 7).cast("int").alias("weekend"),
        )
        .join(places, "customer_id", "left")
        .join(contents, "order_id", "left")
        .withColumn("same_state", F.coalesce((F.col("customer_state") == F.col("seller_state")).cast("int"), F.lit(0)))
        .fillna(0, NUMBERS)
        .fillna("none", PLACES)
    )


def lateness_model() -> Pipeline:
    """Logistic regression; its penalty keeps rare states near the average."""
    codes = [f"{place}_code" for place in PLACES]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=PLACES, outputCols=codes, handleInvalid="keep"),
            OneHotEncoder(inputCols=codes, outputCols=[f"{code}s" for code in codes]),
            VectorAssembler(inputCols=NUMBERS, outputCol="numbers"),
            StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
            VectorAssembler(inputCols=["scaled", *[f"{code}s" for code in codes]], outputCol="features"),
            LogisticRegression(labelCol="label", regParam=0.01, standardization=False),
        ]
    )


def train_lateness_model(known: DataFrame) -> PipelineModel:
    """Fit the model on orders with a ``label``, and store its regression in a new folder.

    A regression that was just fitted keeps its training summary, and with it the session,
    which can't be sent to tasks once the session has observed metrics. A stored one has
    only its coefficients."""
    *features, regression = lateness_model().fit(known).stages
    folder = new_folder(known.sparkSession, "lateness-model")
    regression.save(folder)
    return PipelineModel([*features, LogisticRegressionModel.load(folder)])


def predict_late_delivery(
    orders: DataFrame, customers: DataFrame, lines: DataFrame, sellers: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """The chance that a delivered order of the last days came late.

    The last ``holdout_days`` + 1 days up to the latest purchase are predicted by a
    model of the orders that were both purchased and delivered before. Returns
    ``order_id``, ``late_probability`` and ``is_late``: delivered on a later day than
    estimated. Without earlier deliveries, or with none late or all late, every order
    gets their share, or 0.
    """
    last = orders.agg(F.max(F.col("order_purchase_timestamp").cast("date"))).first()[0]
    begin = F.date_sub(F.lit(last).cast("date"), holdout_days).cast("timestamp_ntz")
    arrived = F.col("order_delivered_customer_date")
    is_late = arrived.cast("date") > F.col("order_estimated_delivery_date").cast("date")
    outcomes = orders.where(arrived.isNotNull()).select("order_id", arrived.alias("arrived"), is_late.alias("is_late"))
    delivered = purchase_features(orders.where(arrived.isNotNull()), customers, lines, sellers).join(outcomes, "order_id")
    known = delivered.where((F.col("order_purchase_timestamp") < begin) & (F.col("arrived") < begin))
    asked = delivered.where(F.col("order_purchase_timestamp") >= begin)
    shares = known.agg(F.avg(F.col("is_late").cast("double"))).first()[0]
    if not shares or shares == 1:
        return asked.select("order_id", F.lit(shares or 0.0).alias("late_probability"), "is_late")
    model = train_lateness_model(known.withColumn("label", F.col("is_late").cast("double")))
    probability = vector_to_array("probability")[1].alias("late_probability")
    return model.transform(asked).select("order_id", probability, "is_late")
