"""Sales reports over orders, their lines and the parts sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.plans.base import Job
from loomkit.sources.layout import write_partitioned

# What a part costs us, as a share of its retail price.
COST_SHARE = 0.5

CUSTOMER_PROFITS = (
    "o_custkey long, orders long, revenue double, cost double, profit double, unpriced_sales long, month date"
)


def customer_profits(lines: DataFrame, parts: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue, cost and profit per customer and month of order.

    A sale without a known part, or with a missing or non-finite price, discount
    or quantity, is unpriced: it is counted and adds nothing.  Sales of unknown
    orders stand under a NULL customer and month.  Lines are added up per order
    before they meet the orders, so an order counts once without a distinct count.
    """
    values = ("l_extendedprice", "l_discount", "l_quantity", "p_retailprice")
    priced = F.lit(True)
    for value in values:
        priced = priced & F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    sales = lines.join(parts, lines.l_partkey == parts.p_partkey, "left").select("l_orderkey", *values, priced.alias("priced"))
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    cost = F.col("l_quantity") * F.col("p_retailprice") * COST_SHARE
    per_order = sales.groupBy("l_orderkey").agg(
        F.max("priced").cast("long").alias("orders"),
        F.coalesce(F.sum(F.when(F.col("priced"), revenue)), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("priced"), cost)), F.lit(0.0)).alias("cost"),
        F.count_if(~F.col("priced")).alias("unpriced_sales"),
    )
    dated = orders.select("o_orderkey", "o_custkey", F.trunc("o_orderdate", "month").alias("month"))
    sums = ("orders", "revenue", "cost", "unpriced_sales")
    return (
        per_order.join(dated, per_order.l_orderkey == dated.o_orderkey, "left")
        .groupBy("o_custkey", "month")
        .agg(*(F.sum(c).alias(c) for c in sums))
        .withColumn("profit", F.col("revenue") - F.col("cost"))
    )


def monthly_profit_report(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Orders, revenue, cost, profit and margin per month, added up from the stored profit per customer.

    The table ``customer_profits`` in the run's folder is partitioned by month;
    reports and experiments that read it agree with each other.
    """
    job = Job(spark, data_dir, "monthly_profit_report", state_dir)
    table = job.path("customer_profits")
    write_partitioned(customer_profits(job.read("lineitem"), job.read("part"), job.read("orders")), table, ["month"])
    sums = ("orders", "revenue", "cost", "profit", "unpriced_sales")
    months = spark.read.schema(CUSTOMER_PROFITS).parquet(table).groupBy("month").agg(*(F.sum(c).alias(c) for c in sums))
    margin = F.try_divide("profit", "revenue").alias("margin")
    return months.select("month", "orders", "revenue", "cost", "profit", margin, "unpriced_sales")
