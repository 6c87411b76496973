"""Customer reports on the API feeds: purchase summaries, cohort retention and identity resolution."""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.dates import month_number, utc_date
from tierhouse.functions.parsing import parse_instant, parse_number
from tierhouse.operators.graphs import connected_components
from tierhouse.operators.joins import lookup
from tierhouse.sources.archive import CLOSING_DATE, Archive, Source, open_archive


def completed_orders(archive: Archive) -> DataFrame:
    """Return the current, completed API orders with a numeric `amount` and an `ordered_at` timestamp."""
    orders = archive.current(
        "api_orders", "id", "customer_id", "total", "status", "order_date"
    )
    return orders.filter(
        "id IS NOT NULL AND customer_id IS NOT NULL AND status = 'completed'"
    ).select(
        "customer_id",
        parse_number(F.col("total")).alias("amount"),
        parse_instant(F.col("order_date")).alias("ordered_at"),
    )


def _read_customers(archive: Archive, column: str) -> DataFrame:
    customers = archive.current("api_customers", "id", column).filter("id IS NOT NULL")
    return customers.withColumnRenamed("id", "customer_id")


def customer_summary(
    spark: SparkSession, source: Source, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Return each customer's completed order count, total spend and days since the last order.

    Customers without orders are included. Unparseable totals are excluded from spend, and unparseable dates
    from recency.
    """
    archive = open_archive(spark, source)
    purchases = (
        completed_orders(archive)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("amount").alias("spend"),
            F.min("ordered_at").alias("first_order"),
            F.max("ordered_at").alias("last_order"),
        )
    )
    summaries = _read_customers(archive, "name").join(purchases, "customer_id", "left")
    return summaries.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        F.zeroifnull("orders").alias("orders"),
        F.zeroifnull("spend").alias("spend"),
        "first_order",
        "last_order",
        F.datediff(F.lit(as_of), utc_date("last_order")).alias("recency_days"),
    )


def customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention as the fraction of each monthly sign-up cohort that orders in each month.

    Months are in UTC, and `months_since` is 0 for the month of sign-up. Orders dated before that month are
    ignored.
    """
    archive = open_archive(spark, source)
    signup_month = F.trunc(utc_date(parse_instant(F.col("created_at"))), "month")
    cohorts = _read_customers(archive, "created_at").select(
        "customer_id", signup_month.alias("cohort")
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    active_months = (
        completed_orders(archive)
        .groupBy("customer_id", F.trunc(utc_date("ordered_at"), "month").alias("month"))
        .agg(F.count("*").alias("orders"))
    )
    activity = (
        active_months.join(cohorts, "customer_id")
        .groupBy(
            "cohort",
            (month_number("month") - month_number("cohort")).alias("months_since"),
        )
        .agg(F.count("*").alias("buyers"), F.sum("orders").alias("orders"))
        .filter("months_since >= 0")
    )
    return activity.join(cohort_sizes, "cohort").selectExpr(
        "cohort",
        "months_since",
        "cohort_size",
        "buyers",
        "orders",
        "buyers / cohort_size AS retention",
    )


def customer_identity_groups(
    spark: SparkSession, source: Source, max_ids_per_contact: int = 20
) -> DataFrame:
    """Resolve identities by grouping customer ids transitively linked by e-mail address or phone number.

    A contact ever used by more than `max_ids_per_contact` ids is treated as a placeholder and ignored.
    """
    customers = (
        open_archive(spark, source).rows("api_customers").filter("id IS NOT NULL")
    )
    email = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    phone = F.regexp_replace("phone", "[^0-9]", "")
    keys = ["kind", "value"]
    contacts = (
        customers.select("id", F.posexplode(F.array(email, phone)).alias(*keys))
        .filter("value != ''")
        .distinct()
    )
    shared_contacts = (
        contacts.groupBy(keys)
        .agg(F.min("id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders").between(2, max_ids_per_contact))
    )
    components = connected_components(
        lookup(contacts, shared_contacts, keys, "inner").select("id", "first_holder")
    )
    groups = lookup(
        components, components.groupBy("component").count(), ["component"]
    ).withColumnRenamed("node", "id")
    all_customers = customers.select("id").distinct().join(groups, "id", "left")
    return all_customers.select(
        F.col("id").alias("customer_id"),
        F.coalesce("component", "id").alias("group_id"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
    )
