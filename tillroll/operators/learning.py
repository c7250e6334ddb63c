"""Customer segments and a next-purchase model learned from RFM measures with Spark ML.

Both start from one row per customer, so the work grows with the number of
customers, not lines; fitting and scoring are distributed by Spark ML
(k-means|| for the segments, logistic regression for the model).  Features are
log-scaled Frequency and Monetary, which are heavy-tailed, and Recency, all
standardised before fitting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import rfm
from tillroll.operators.cleaning import DEFAULT_COUNTRY, clean_lines
from tillroll.session import checkpointed

FEATURES = ("recency_f", "frequency_f", "monetary_f")
SEGMENTS = 4
SEED = 7
HORIZON_DAYS = 90
# Share of customers, chosen by a hash of CustomerID, that train the model; the rest measure it.
TRAIN_SHARE = 0.8


def rfm_features(measures: DataFrame) -> DataFrame:
    """Adds the unscaled features: Recency in days, log(1 + Frequency), log(1 + Monetary)."""
    return measures.withColumns(
        {
            "recency_f": F.col("Recency").cast("double"),
            "frequency_f": F.log1p(F.col("Frequency").cast("double")),
            "monetary_f": F.log1p(F.col("Monetary").cast("double")),
        }
    )


def complete() -> Column:
    """True where all three features are known."""
    return F.col("recency_f").isNotNull() & F.col("monetary_f").isNotNull() & ~F.isnan("monetary_f")


def scaled_features_stages() -> list:
    return [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def fit_segments(measures: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> PipelineModel:
    """Fits scaling and k-means on the customers whose three measures are known."""
    rows = rfm_features(measures)
    return Pipeline(stages=[*scaled_features_stages(), KMeans(k=k, seed=seed, featuresCol="features")]).fit(
        rows.filter(complete())
    )


def rfm_segments(measures: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """Assigns every customer to its nearest segment centre in scaled RFM space.

    Returns one row per input customer with its measures, ``segment`` (0 to
    k - 1) and the squared distance to the centre.  Customers with no
    readable invoice date have no Recency and keep a null segment rather than
    being dropped.
    """
    # Read by scaling, fitting, placing and the final join: materialise once.
    measures = checkpointed(measures)
    model = fit_segments(measures, k, seed)
    centers = model.stages[-1].clusterCenters()
    rows = rfm_features(measures)
    placed = model.transform(rows.filter(complete()))
    center_arrays = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    diff = F.zip_with(
        vector_to_array("features"), F.element_at(center_arrays, F.col("prediction") + 1), lambda a, b: (a - b) * (a - b)
    )
    assigned = placed.select(
        "CustomerID",
        F.col("prediction").alias("segment"),
        F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x).alias("distance"),
    )
    return measures.select("CustomerID", "Recency", "Frequency", "Monetary").join(assigned, "CustomerID", "left")


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Size and mean measures per segment, for naming the segments."""
    return (
        segments.filter(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("Recency").alias("avg_recency"),
            F.avg("Frequency").alias("avg_frequency"),
            F.avg(F.col("Monetary").cast("double")).alias("avg_monetary"),
        )
    )


def in_training_share(share: float = TRAIN_SHARE) -> Column:
    """True for the customers that train the model: a fixed share by a hash of CustomerID."""
    bucket = F.pmod(F.xxhash64(F.col("CustomerID")), F.lit(1000))
    return bucket < F.lit(int(share * 1000))


def latest_invoice_day(invoices: DataFrame) -> dt.date | None:
    """The latest invoice day over all invoices: one value, aggregated by Spark."""
    return invoices.agg(F.max(F.to_date("InvoiceDate"))).first()[0]


def purchase_examples(invoices: DataFrame, cutoff: str | dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """One row per customer who bought before ``cutoff``: RFM as of the cutoff, and
    ``label`` 1.0 when the customer bought again within ``horizon_days`` from it."""
    day = F.to_date("InvoiceDate")
    start = F.lit(str(cutoff)).cast("date")
    before = invoices.filter(day < start)
    measures = rfm.customer_rfm_from_invoices(before, as_of=str(cutoff))
    after = (
        invoices.filter((day >= start) & (day < F.date_add(start, horizon_days)))
        .select("CustomerID")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    return measures.join(after, "CustomerID", "left").fillna({"label": 0.0})


def fit_next_purchase(examples: DataFrame) -> PipelineModel:
    """Fits scaling and logistic regression on the training share of the examples."""
    rows = rfm_features(examples)
    train = rows.filter(complete() & in_training_share())
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*scaled_features_stages(), lr]).fit(train)


def held_out_auc(model: PipelineModel, examples: DataFrame) -> float:
    """Area under the ROC curve on the customers left out of training."""
    rows = rfm_features(examples)
    test = model.transform(rows.filter(complete() & ~in_training_share()))
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(test)


def next_purchase_scores(
    lines: DataFrame,
    country: str = DEFAULT_COUNTRY,
    cutoff: str | dt.date | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Learns at ``cutoff`` who buys again within the horizon, then scores every customer now.

    ``cutoff`` defaults to ``horizon_days`` before the latest invoice day, so
    the label window is the last stretch of data.  Every customer of the
    country is scored on RFM as of the day after the latest invoice, giving
    the probability of a purchase in the next ``horizon_days``; a customer
    with no readable invoice date keeps a null probability.
    """
    # Read three times below (latest day, examples, current measures): materialise once.
    invoices = checkpointed(rfm.invoice_totals(clean_lines(lines, country)))
    latest = latest_invoice_day(invoices)
    if latest is None:
        raise ValueError("no invoice has a readable date")
    if cutoff is None:
        cutoff = latest - dt.timedelta(days=horizon_days)
    model = fit_next_purchase(purchase_examples(invoices, cutoff, horizon_days))
    now = latest + dt.timedelta(days=1)
    current = rfm.customer_rfm_from_invoices(invoices, as_of=str(now))
    rows = rfm_features(current)
    scored = model.transform(rows.filter(complete())).select(
        "CustomerID", vector_to_array("probability")[1].alias("buy_probability")
    )
    return current.join(scored, "CustomerID", "left").select(
        "CustomerID",
        "Recency",
        "Frequency",
        "Monetary",
        F.lit(now).alias("scored_on"),
        "buy_probability",
    )
