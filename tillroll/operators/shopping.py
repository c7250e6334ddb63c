"""How customers shop: repeat buying by cohort, returned goods, and products bought together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_ts
from tillroll.functions.money import line_total, rounded_price
from tillroll.operators.cleaning import DEFAULT_COUNTRY, clean_lines, filter_country, filter_known_customers
from tillroll.operators.rfm import invoice_totals
from tillroll.session import stored


def customer_cohort_retention(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Per month of first purchase, how many of its customers buy in each later month.

    Invoices shrink to one row per customer and month before anything is
    compared, so the window holds at most a customer's months.
    """
    invoices = invoice_totals(clean_lines(lines, country)).filter(F.col("InvoiceDate").isNotNull())
    months = invoices.select("CustomerID", F.to_date(F.trunc("InvoiceDate", "month")).alias("month")).distinct()
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("CustomerID")))
    buyers = cohorts.groupBy("cohort_month", "month").agg(F.count("*").alias("customers"))
    # Every customer of a cohort buys in its first month, so the largest count is the cohort's size.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return buyers.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_after"),
        "customers",
        (F.col("customers") / size).alias("retention"),
    )


def match_returns_to_sales(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Each returned line with the customer's latest sale of that product up to the return.

    Sales and returns first shrink to one row per customer, product and time.
    The search for the latest sale runs over those times, and its result is
    joined to the return lines: a customer who returns one product in many
    lines never puts those lines into one sort.
    """
    key = ["CustomerID", "StockCode"]
    returned = filter_known_customers(filter_country(lines, country)).filter(
        (F.col("Quantity") < 0) & (rounded_price() > 0)
    )
    returned = returned.select(
        "InvoiceNo",
        *key,
        "Quantity",
        parse_invoice_ts("InvoiceDate").alias("return_ts"),
        (-line_total()).cast("decimal(38,4)").alias("returned_value"),
    )
    sold = clean_lines(lines, country).filter(F.col("Quantity") > 0)
    sold = sold.select(*key, parse_invoice_ts("InvoiceDate").alias("ts"), "InvoiceNo", F.lit(True).alias("sale"))
    asked = returned.select(*key, F.col("return_ts").alias("ts"), F.lit(None).cast("string").alias("InvoiceNo"), F.lit(False).alias("sale"))
    times = (
        sold.unionAll(asked)
        .filter(F.col("StockCode").isNotNull() & F.col("ts").isNotNull())
        .groupBy(*key, "ts")
        .agg(F.max("InvoiceNo").alias("invoice"), F.max("sale").alias("sale"), (~F.min("sale")).alias("asked"))
    )
    sale = F.when(F.col("sale"), F.struct(F.col("invoice").alias("sale_invoice"), F.col("ts").alias("sale_ts")))
    latest = times.withColumn("latest", F.last(sale, ignorenulls=True).over(Window.partitionBy(*key).orderBy("ts")))
    latest = latest.filter("asked").select(*key, F.col("ts").alias("return_ts"), "latest.*")
    return returned.join(latest, [*key, "return_ts"], "left").select(
        "InvoiceNo", *key[::-1], "Quantity", "return_ts", "returned_value", "sale_invoice", "sale_ts"
    )


def basket_items(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Each product of each basket once, stored; a basket is an invoice with a number and its customer."""
    items = clean_lines(lines, country).filter(F.col("InvoiceNo").isNotNull() & F.col("StockCode").isNotNull())
    return stored(items.select("InvoiceNo", "CustomerID", "StockCode").distinct())


def products_bought_together(lines: DataFrame, country: str = DEFAULT_COUNTRY, min_support: float = 0.01) -> DataFrame:
    """Ordered pairs of products that share at least ``min_support`` of all baskets."""
    return common_pairs(basket_items(lines, country), min_support)


def common_pairs(items: DataFrame, min_support: float) -> DataFrame:
    """The pairs of :func:`products_bought_together` among the items of baskets.

    A pair can only be that common if both of its products are. Rare products
    leave first, so a basket pairs at most the common ones, whose number is
    bounded by the mean basket size divided by ``min_support``. The common
    products are stored: Spark sees how few they are and leaves the items
    where they lie when it joins them.
    """
    basket = ["InvoiceNo", "CustomerID"]
    total = F.lit(items.select(*basket).distinct().count()).cast("bigint")
    enough = F.lit(Decimal(str(min_support))) * total
    common = stored(items.groupBy("StockCode").agg(F.count("*").alias("holders")).filter(F.col("holders") >= enough))
    held = items.join(common, "StockCode").groupBy(*basket).agg(F.collect_list(F.struct("StockCode", "holders")).alias("held"))
    pairs = held.select(F.explode("held").alias("a"), "held").select("a", F.explode("held").alias("b"))
    pairs = pairs.filter("a.StockCode <> b.StockCode").groupBy("a", "b").agg(F.count("*").alias("baskets"))
    a, b = F.col("a.holders"), F.col("b.holders")
    return pairs.filter(F.col("baskets") >= enough).select(
        F.col("a.StockCode").alias("product"),
        F.col("b.StockCode").alias("also_bought"),
        "baskets",
        (F.col("baskets") / a).alias("confidence"),
        (F.col("baskets").cast("double") * total / (a.cast("double") * b)).alias("lift"),
    )


def ranked_leads(pairs: DataFrame) -> DataFrame:
    """Each product's pairs with their ``place`` from the greatest confidence down.

    Each product also leads to itself, at place 0, which marks it as bought.
    """
    best_first = Window.partitionBy("product").orderBy(F.desc("confidence"), "also_bought")
    placed = pairs.withColumns({"own": F.lit(False), "place": F.row_number().over(best_first)})
    own = pairs.select("product").distinct().select("product", F.col("product").alias("also_bought"), F.lit(None).cast("double").alias("confidence"), F.lit(True).alias("own"), F.lit(0).alias("place"))
    return placed.unionAll(own)


def candidates(bought: DataFrame, leads: DataFrame, k: int) -> DataFrame:
    """What each customer's products lead to, as far down as one of their ``k`` best can stand.

    All that stands above a product in a list scores at least as well. So below
    ``k`` places, and one more for each product the customer has bought,
    nothing can be among the best.
    """
    each = bought.select("CustomerID", (F.size("products") + k).alias("deepest"), F.explode("products").alias("owned"))
    # Every product here leads somewhere. A left join keeps Spark from moving the customers instead of the leads.
    return each.join(leads, (F.col("owned") == F.col("product")) & (F.col("place") <= F.col("deepest")), "left")


def customer_recommendations(lines: DataFrame, country: str = DEFAULT_COUNTRY, min_support: float = 0.01, k: int = 10) -> DataFrame:
    """For each customer the ``k`` products that best go with what they have bought, without those they have bought.

    A product's score is the greatest confidence of the pairs that lead to it
    from the customer's products; ties go to the smaller code.  Pairs are
    those of :func:`products_bought_together`, whose number the support
    bounds, so each customer meets few of them.

    A customer's products are gathered once, and all that follows stays where
    they are.
    """
    items = basket_items(lines, country)
    pairs = stored(common_pairs(items, min_support).select("product", "also_bought", "confidence"))
    leads = stored(ranked_leads(pairs))
    wanted = items.withColumnRenamed("StockCode", "product").join(leads.filter("own"), "product", "left_semi")
    bought = wanted.groupBy("CustomerID").agg(F.collect_set("product").alias("products"))
    led_to = candidates(bought, leads, k)
    led_to = led_to.groupBy("CustomerID", F.col("also_bought").alias("product")).agg(F.max("confidence").alias("score"), F.bool_or("own").alias("own"))
    rank = F.row_number().over(Window.partitionBy("CustomerID").orderBy(F.desc("score"), "product"))
    ranked = led_to.filter("NOT own").withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k).select("CustomerID", "rank", "product", "score")


def product_demand_forecast(lines: DataFrame, first: str = "2023-07-03", cutoffs: int = 13, periods: int = 13) -> DataFrame:
    """Units of each product that sell in the four weeks from each cutoff, and what the weeks before let expect.

    Cutoffs follow each other every four weeks from ``first``, so the time
    between them is cut into periods that serve both sides.  The forecast is
    the mean of the ``periods`` before the cutoff (a year), or of those since the
    product's first sale if there are fewer; periods without a sale count.
    Products have a row for each cutoff after their first sale.
    """
    sold = lines.filter((F.col("StockCode").isNotNull()) & (F.col("Quantity") > 0) & (rounded_price() > 0))
    # Times are parsed once per product and text.
    sold = sold.groupBy("StockCode", "InvoiceDate").agg(F.sum("Quantity").alias("units"))
    period = F.floor(F.datediff(parse_invoice_ts("InvoiceDate"), F.lit(first).cast("date")) / 28).cast("int")
    units = sold.groupBy("StockCode", period.alias("period")).agg(F.sum("units").alias("units")).filter("period IS NOT NULL")
    started = units.groupBy("StockCode").agg(F.min("period").alias("first")).filter(F.col("first") < cutoffs)
    every = started.select("StockCode", "first", F.explode(F.sequence(F.greatest("first", F.lit(-periods)), F.lit(cutoffs - 1))).alias("period"))
    filled = every.join(units, ["StockCode", "period"], "left").withColumn("units", F.coalesce("units", F.lit(0)))
    before = Window.partitionBy("StockCode").orderBy("period").rowsBetween(-periods, -1)
    return filled.withColumn("predicted_units", F.avg("units").over(before)).filter("period >= 0 AND period > first").select(
        F.date_add(F.lit(first).cast("date"), F.col("period") * 28).alias("cutoff"), "StockCode", F.col("units").alias("actual_units"), "predicted_units"
    )
