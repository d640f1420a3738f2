"""Identity resolution: customer ids linked by a shared email or phone, transitively.

Connected components of the ids, each linked to the least id that shares one
of its contact keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.money import exact_sum
from shoplake.operators.components import connected_components

#: What a merged customer keeps, each from the newest record that has it.
MERGED_COLUMNS = ["customer_name", "email", "phone", "birth_date", "city", "country"]


def contact_keys(users: DataFrame) -> DataFrame:
    """(id, key) pairs: trimmed lower-case email and digits-only phone; empty keys dropped."""
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    phone = F.regexp_replace("phone", r"[^0-9]", "")
    rows = users.where(F.col("id").isNotNull())
    keys = rows.select("id", F.concat(F.lit("e:"), email).alias("key"), email.alias("_raw")).unionByName(
        rows.select("id", F.concat(F.lit("p:"), phone).alias("key"), phone.alias("_raw"))
    )
    return keys.where(F.col("_raw").isNotNull() & (F.col("_raw") != "")).select("id", "key").distinct()


def clusters(users: DataFrame) -> DataFrame:
    """One row per id: the least id of its cluster and the cluster's size."""
    keys = contact_keys(users)
    # Each id is linked to the least id of each of its keys, so a popular key makes a star and not all pairs.
    links = keys.join(keys.groupBy("key").agg(F.min("id").alias("least")), "key").select(F.col("id").alias("a"), F.col("least").alias("b"))
    ids = users.where(F.col("id").isNotNull()).select("id").distinct()
    found = connected_components(links.union(ids.select("id", "id"))).checkpoint()
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return found.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def with_surviving_owner(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``rows`` with the surviving id as ``customer_id``; ids without a cluster stay.

    ``members`` is the outcome of :func:`clusters`.
    """
    survivors = members.select(F.col("customer_id").alias("old_"), F.col("cluster_id").alias("new_"))
    owner = F.coalesce("new_", F.col("customer_id").cast("bigint")).alias("customer_id")
    return rows.join(survivors, F.col("customer_id") == F.col("old_"), "left").select(
        *[owner if c == "customer_id" else F.col(c) for c in rows.columns]
    )


def merged_customers(members: DataFrame, customers: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per cluster: all its ids, its newest known values, and the carts and revenue of its sales.

    ``customers`` are current records with their ``batch_id``; between records of
    one batch the least id wins. ``sales`` carry surviving ids.
    """
    records = customers.select("customer_id", "batch_id", *MERGED_COLUMNS)
    newest = F.struct("batch_id", -F.col("customer_id"))
    people = members.join(records, "customer_id", "left").groupBy("cluster_id").agg(
        F.sort_array(F.collect_set("customer_id")).alias("merged_ids"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in MERGED_COLUMNS],
    )
    totals = sales.groupBy(F.col("customer_id").alias("cluster_id")).agg(
        F.count_distinct("cart_id").alias("carts"), exact_sum("line_net_amount").cast("double").alias("net_revenue")
    )
    return people.join(totals, "cluster_id", "left").select(
        F.col("cluster_id").alias("customer_id"), "merged_ids", *MERGED_COLUMNS,
        F.coalesce("carts", F.lit(0)).cast("bigint").alias("carts"), F.coalesce("net_revenue", F.lit(0.0)).alias("net_revenue"),
    )
