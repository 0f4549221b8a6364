"""Reports over the customers replica: what customers owe, and what changed between two moments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import cdc

EARLIER = cdc.AS_OF_TIME
LATER = dt.datetime(2026, 3, 22, 12, 0, 0)
#: Columns whose values count as a change of a customer, in the order they are reported.
COMPARED = sorted(name for name, _ in cdc.CUSTOMERS_COLUMNS if name != "id")


def customer_invoice_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each customer was invoiced and still owes, per currency.

    Invoices of customers that the replica doesn't hold (deleted, never
    seen or null) are kept, with ``customer_live`` false.
    """
    unpaid = F.sum(F.when(F.col("paid") == F.lit(False), F.col("amount")))
    balance = cdc.invoices_replica(spark, tables_dir).groupBy("customer_id", "currency").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("total_amount"),
        F.coalesce(unpaid, F.lit(0.0)).alias("unpaid_amount"))
    customers = cdc.customers_replica(spark, tables_dir).select("id", "name", "status")
    return balance.join(customers, F.col("customer_id") == F.col("id"), "left").select(
        "customer_id", "currency", F.col("id").isNotNull().alias("customer_live"), "name", "status",
        "invoices", "total_amount", "unpaid_amount")


def replica_changes_between(spark: SparkSession, tables_dir: str, earlier: dt.datetime = EARLIER,
                            later: dt.datetime = LATER) -> DataFrame:
    """Customers that differ between two moments, for a copy that takes over only what changed.

    Values compare exactly and two nulls are equal; a customer back at its
    earlier values gives no row.
    """
    old, new = (cdc.replica_as_of_time(spark, tables_dir, at).alias(name) for at, name in ((earlier, "old"), (later, "new")))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), F.lit(name)) for name in COMPARED]))
    change = (F.when(F.col("old.id").isNull(), "added").when(F.col("new.id").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return (old.join(new, F.col("old.id") == F.col("new.id"), "full")
            .select(F.coalesce("new.id", "old.id").alias("id"), change.alias("change"),
                    F.when(change == "changed", differing).alias("changed_columns"),
                    *[F.col(f"new.{name}") for name, _ in cdc.CUSTOMERS_COLUMNS if name != "id"])
            .where(F.col("change").isNotNull()))


CUSTOMER_INVOICE_BALANCE_SQL = f"""
SELECT b.customer_id, b.currency, c.id IS NOT NULL AS customer_live, c.name, c.status,
       b.invoices, b.total_amount, b.unpaid_amount
FROM (SELECT customer_id, currency, count(*) AS invoices, sum(amount) AS total_amount,
             coalesce(sum(amount) FILTER (WHERE paid = false), 0) AS unpaid_amount
      FROM ({cdc.INVOICES_REPLICA_SQL}) GROUP BY customer_id, currency) b
LEFT JOIN ({cdc.CUSTOMERS_REPLICA_SQL}) c ON c.id = b.customer_id"""

CUSTOMERS_LATER_SQL = cdc.replica_sql(cdc.CUSTOMERS_TOPIC, cdc.CUSTOMERS_COLUMNS,
                                      "\"timestamp\" <= TIMESTAMP '2026-03-22 12:00:00'")

REPLICA_CHANGES_SQL = f"""
WITH compared AS (
  SELECT coalesce(n.id, o.id) AS id, o.id IS NULL AS is_new, n.id IS NULL AS is_gone,
         list_filter([CASE WHEN n.created_at IS DISTINCT FROM o.created_at THEN 'created_at' END,
                      CASE WHEN n.email IS DISTINCT FROM o.email THEN 'email' END,
                      CASE WHEN n.name IS DISTINCT FROM o.name THEN 'name' END,
                      CASE WHEN n.status IS DISTINCT FROM o.status THEN 'status' END,
                      CASE WHEN n.tier IS DISTINCT FROM o.tier THEN 'tier' END,
                      CASE WHEN n.updated_at IS DISTINCT FROM o.updated_at THEN 'updated_at' END],
                     lambda x: x IS NOT NULL) AS differing,
         n.name, n.email, n.status, n.created_at, n.updated_at, n.tier
  FROM ({cdc.CUSTOMERS_AS_OF_SQL}) o FULL JOIN ({CUSTOMERS_LATER_SQL}) n ON n.id = o.id)
SELECT id, CASE WHEN is_new THEN 'added' WHEN is_gone THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN NOT is_new AND NOT is_gone THEN differing END AS changed_columns,
       name, email, status, created_at, updated_at, tier
FROM compared WHERE is_new OR is_gone OR len(differing) > 0"""
