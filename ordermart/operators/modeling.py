"""Statistical and learned models over the fact.

Closed-form statistics (least squares, z-scores) are aggregates; learned
models use Spark MLlib estimators, which train on the executors. Only
fitted coefficients, never rows, come back to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money, money_total
from ordermart.functions.best_scores import best_new_scores
from ordermart.functions.storage import stored
from ordermart.functions.ranking import count_strictly_before
from ordermart.operators import with_mart_tables
from ordermart.operators.reports import with_known_customers

CATEGORICAL_FEATURES = ["ship_mode", "category", "sub_category", "segment", "region"]
NUMERIC_FEATURES = ["discount", "quantity", "price"]


def _known_product_lines(fact: DataFrame, products: DataFrame, cols: list[str]) -> DataFrame:
    return fact.select("product_id", *cols).join(products.select("product_id", "category", "sub_category"),
                                                 "product_id")


def discount_profit_slope_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Least-squares line margin = intercept + slope x discount per category,
    from one pass of sufficient statistics (``regr_*`` aggregates)."""
    lines = _known_product_lines(fact, products, ["profit", "price", "discount"]).where(
        F.col("profit").isNotNull() & (F.col("price") > 0) & F.col("discount").between(0, 1))
    margin = F.col("profit") / F.col("price")
    out = lines.groupBy("category").agg(
        F.count("*").alias("lines"),
        F.count_distinct("discount").alias("_discounts"),
        F.regr_slope(margin, "discount").alias("slope"),
        F.regr_intercept(margin, "discount").alias("intercept"),
        F.regr_r2(margin, "discount").alias("r2"),
    )
    return out.where(F.col("_discounts") >= 2).drop("_discounts")


def profit_outlier_lines(fact: DataFrame, products: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Lines whose profit lies more than ``threshold`` population standard
    deviations from their sub-category mean. The per-sub-category
    statistics are one small aggregate, broadcast back to the lines after a
    size check, so no sub-category's lines meet in one task."""
    lines = fact.select("order_id", "product_id", "profit").where(F.col("profit").isNotNull()).join(
        products.select("product_id", "sub_category"), "product_id")
    stats = stored(lines.groupBy(F.col("sub_category").alias("_sub")).agg(
        F.avg("profit").alias("_mean"), F.stddev_pop("profit").alias("_sd")))
    j = lines.join(stats, F.col("sub_category").eqNullSafe(F.col("_sub"))).where(F.col("_sd") > 0)
    z = (F.col("profit") - F.col("_mean")) / F.col("_sd")
    return j.select("order_id", "product_id", "sub_category", "profit", z.alias("z")).where(F.abs("z") > threshold)


def loss_line_classifier(fact: DataFrame, train_until: str = "2016-12-31", score_year: int = 2017) -> DataFrame:
    """Logistic regression of loss (profit < 0) on discount, quantity,
    price and one-hot ship mode, category, sub-category, segment and region,
    trained on lines up to ``train_until`` and scoring lines of
    ``score_year``. Profit is never a feature."""
    lines = fact.where(F.col("order_date").isNotNull() & F.col("profit").isNotNull()).select(
        "order_id", "product_id", "order_date", *CATEGORICAL_FEATURES,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES],
        (F.col("profit") < 0).alias("loss"))
    # Stored once: every step of the fit reads the lines again.
    lines = stored(lines.withColumn("label", F.col("loss").cast("double")).withColumn(
        "discount_sq", F.col("discount") * F.col("discount")))
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, "discount_sq", *[f"{c}_oh" for c in CATEGORICAL_FEATURES]],
        outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    model = Pipeline(stages=[*indexers, encoder, assembler, scaler,
                             LogisticRegression(maxIter=20, regParam=0.001)]).fit(
        lines.where(F.col("order_date") <= F.lit(train_until).cast("date")))
    scored = model.transform(lines.where(F.year("order_date") == score_year))
    return scored.select("order_id", "product_id", "loss",
                         vector_to_array("probability")[1].alias("p_loss"))


def customer_features(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per known customer: orders, sales, profit and mean discount."""
    per = fact.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(money_total("price"), F.lit(0.0)).alias("sales"),
        F.coalesce(money_total("profit"), F.lit(0.0)).alias("profit"),
        F.coalesce(F.avg("discount"), F.lit(0.0)).alias("mean_discount"),
    )
    return with_known_customers(per, customers)


def customer_segments_kmeans(fact: DataFrame, customers: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means clusters of customers on standardised order frequency,
    sales, profit and discount use. Returns each customer's segment and
    the features it was placed by."""
    # Stored once: the scaler, the clustering and the result each read the customers again.
    feats = stored(customer_features(fact, customers))
    cols = ["orders", "sales", "profit", "mean_discount"]
    assembler = VectorAssembler(inputCols=cols, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, km]).fit(feats)
    return model.transform(feats).select("customer_id", F.col("segment").cast("int"), *cols)


def _dense_ids(df: DataFrame, col: str, out: str) -> DataFrame:
    """Map distinct values of ``col`` to consecutive ints 0..n-1 without
    collecting the values: the index of a value is the number of distinct
    values strictly before it."""
    distinct = df.select(col).distinct()
    return count_strictly_before(distinct, [], col, descending=False, out=out).withColumn(
        out, F.col(out).cast("int"))


def product_recommendations(fact: DataFrame, customers: DataFrame, top_n: int = 10, rank: int = 16,
                            seed: int = 11) -> DataFrame:
    """Implicit-feedback ALS on (customer, product, lines bought); each
    customer gets its ``top_n`` best-scored products it has not bought
    (fewer only when fewer remain unbought).

    Purchases are counted before they are matched with the known customers,
    so one with many lines gets there with a row per product."""
    lines = fact.where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    bought = stored(with_known_customers(lines.groupBy("customer_id", "product_id").agg(F.count("*").cast("float").alias("n")), customers))
    users = stored(_dense_ids(bought, "customer_id", "user"))
    items = stored(_dense_ids(bought, "product_id", "item"))
    ratings = stored(bought.join(users, "customer_id").join(items, "product_id").select("user", "item", "n"))
    als = ALS(userCol="user", itemCol="item", ratingCol="n", implicitPrefs=True, rank=rank, maxIter=10,
              regParam=0.05, seed=seed, coldStartStrategy="drop")
    model = als.fit(ratings)
    recs = best_new_scores(model.userFactors, model.itemFactors, ratings.select("user", "item"), top_n)
    return recs.join(users, "user").join(items, "item").select(
        "customer_id", "product_id", "score", F.col("rank").cast("int"))


def monthly_profit_forecast(fact: DataFrame, products: DataFrame, horizon: int = 3,
                            season_prior: float = 4.0) -> DataFrame:
    """Next ``horizon`` months of profit per category: a least-squares trend
    over the month index plus a calendar-month effect, fitted from the
    monthly totals. A calendar month's effect is its mean residual shrunk
    toward zero by n / (n + ``season_prior``), n being the years observed
    for it, so a short history does not chase noise."""
    lines = _known_product_lines(fact.where(F.col("order_date").isNotNull()), products, ["order_date", "profit"])
    monthly = lines.groupBy("category", F.trunc("order_date", "month").alias("month")).agg(
        F.sum(money("profit")).cast("double").alias("profit"))
    monthly = monthly.withColumn("t", F.year("month") * 12 + F.month("month") - 1)
    trend = monthly.groupBy("category").agg(
        F.coalesce(F.regr_slope("profit", "t"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("profit", "t"), F.avg("profit")).alias("intercept"),
        F.max("t").alias("last_t"))
    resid = monthly.join(trend, "category").withColumn(
        "resid", F.col("profit") - (F.col("intercept") + F.col("slope") * F.col("t")))
    season = resid.groupBy("category", (F.col("t") % 12).alias("moy")).agg(
        (F.sum("resid") / (F.count("*") + F.lit(season_prior))).alias("season"))
    future = trend.select("category", "slope", "intercept",
                          F.explode(F.sequence(F.col("last_t") + 1, F.col("last_t") + horizon)).alias("t"))
    future = future.withColumn("moy", F.col("t") % 12).join(season, ["category", "moy"], "left")
    return future.select(
        "category",
        F.make_date((F.col("t") / 12).cast("int"), (F.col("t") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        (F.col("intercept") + F.col("slope") * F.col("t") + F.coalesce("season", F.lit(0.0))).alias("forecast_profit"),
    )


# Independent DuckDB statements of the closed-form models over the raw feeds.
DISCOUNT_PROFIT_SLOPE_BY_CATEGORY_SQL = with_mart_tables("""
SELECT p.category, count(*) AS lines, regr_slope(f.profit / f.price, f.discount) AS slope,
       regr_intercept(f.profit / f.price, f.discount) AS intercept, regr_r2(f.profit / f.price, f.discount) AS r2
FROM fact_orders f JOIN dim_products_details p ON f.product_id = p.product_id
WHERE f.profit IS NOT NULL AND f.price > 0 AND f.discount BETWEEN 0 AND 1
GROUP BY 1 HAVING count(DISTINCT f.discount) >= 2
""")

PROFIT_OUTLIER_LINES_SQL = with_mart_tables("""
, l AS (SELECT f.order_id, f.product_id, p.sub_category, f.profit
        FROM fact_orders f JOIN dim_products_details p ON f.product_id = p.product_id WHERE f.profit IS NOT NULL),
s AS (SELECT sub_category, avg(profit) AS m, stddev_pop(profit) AS sd FROM l GROUP BY 1)
SELECT l.order_id, l.product_id, l.sub_category, l.profit, (l.profit - s.m) / s.sd AS z
FROM l JOIN s ON l.sub_category IS NOT DISTINCT FROM s.sub_category
WHERE s.sd > 0 AND abs((l.profit - s.m) / s.sd) > 4
""")
