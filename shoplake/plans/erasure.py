"""Erasure of customers: out of every landed batch and every table built on them, for good.

The ids of erased customers are kept in ``control/erased_customers``, so that a
batch that is run again lands without them. Rows about a customer leave; carts
and sales stay and no longer say whose they are. The records of what each batch
changed hold whole rows, and are cleaned like the tables.

A run that stops in between is repeated: the ids are written down first, and
cleaning clean rows changes nothing. Copies outside the lake are not reached:
the source itself, backups, and Spark's own checkpoint files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.plans.keyed import correct
from shoplake.plans.lake import Lake

#: The column that names a customer in landed rows, by dataset.
LANDED = {"users": "id", "carts": "userId", "cart_items": "userId"}
#: Refined tables and tables of the star that name customers in ``customer_id``.
BUILT = {
    "silver_customers": ("silver", "customers"),
    "silver_carts": ("silver", "carts"),
    "silver_cart_items": ("silver", "cart_items"),
    "dim_customers": ("gold", "dim_customers"),
    "dim_carts": ("gold", "dim_carts"),
    "fact_sales": ("gold", "fact_sales"),
}
#: Tables whose rows describe customers, and so leave with them.
ABOUT_CUSTOMERS = {"users", "customers", "dim_customers"}


def erased_customers(lake: Lake) -> DataFrame | None:
    """``customer_id`` of everybody erased so far, or None."""
    path = lake.path("control", "erased_customers")
    return lake.spark.read.parquet(path).distinct() if lake.exists(path) else None


def naming(rows: DataFrame, column: str, erased: DataFrame) -> DataFrame:
    """The rows whose ``column`` names an erased customer."""
    gone = erased.select(F.col("customer_id").alias("erased_"))
    return rows.join(gone, F.col(column) == F.col("erased_"), "left_semi")


def cleaned(rows: DataFrame, table: str, column: str, erased: DataFrame) -> DataFrame:
    """``rows`` without erased customers: rows about them go, elsewhere ``column`` becomes null."""
    gone = erased.select(F.col("customer_id").alias("erased_"))
    named = F.col(column) == F.col("erased_")
    if table in ABOUT_CUSTOMERS:
        return rows.join(gone, named, "left_anti")
    blank = F.when(F.col("erased_").isNull(), F.col(column)).alias(column)
    return rows.join(gone, named, "left").select(*[blank if c == column else F.col(c) for c in rows.columns])


def admitted(lake: Lake, dataset: str, rows: DataFrame) -> DataFrame:
    """What of a dataset's incoming rows may land: everything but erased customers."""
    erased = erased_customers(lake) if dataset in LANDED else None
    return rows if erased is None else cleaned(rows, dataset, LANDED[dataset], erased)


def erase(lake: Lake, ids: DataFrame) -> DataFrame:
    """Erase the customers in ``customer_id`` of ``ids``; unknown ids are only remembered.

    Returns for each table its rows afterwards, the rows ``removed`` and those
    whose customer was ``blanked``.
    """
    new = ids.select(F.col("customer_id").cast("bigint")).where("customer_id is not null").distinct()
    before = erased_customers(lake)
    if before is not None:
        new = new.join(before, "customer_id", "left_anti")
    new.write.mode("append").parquet(lake.path("control", "erased_customers"))
    erased = erased_customers(lake)

    def clean(path: str, by: list[str], table: str, column: str) -> int:
        return correct(lake, path, by, lambda rows: naming(rows, column, erased), lambda rows: cleaned(rows, table, column, erased))

    def clean_quarantine(table: str) -> None:
        path = lake.path("quarantine", table)
        if lake.exists(path):
            rows = lake.spark.read.parquet(path)
            if not naming(rows, LANDED[table], erased).isEmpty():
                # Spark doesn't overwrite what it reads; the checkpoint holds cleaned rows only.
                lake.quarantine(cleaned(rows, table, LANDED[table], erased).checkpoint(), table)

    def clean_built(name: str) -> tuple:
        layer, table = BUILT[name]
        clean(lake.path("changes", f"{layer}_{table}"), ["applied", "run"], table, "customer_id")
        path = lake.path(layer, table)
        n = clean(path, ["part"], table, "customer_id")
        rows = lake.spark.read.parquet(path).count()
        return (name, rows, n, 0) if table in ABOUT_CUSTOMERS else (name, rows, 0, n)

    with ThreadPoolExecutor(6) as pool:
        landed = [pool.submit(clean, lake.path("bronze", t), ["batch_id"], t, c) for t, c in LANDED.items()]
        landed += [pool.submit(clean_quarantine, t) for t in LANDED]
        counts = list(pool.map(clean_built, BUILT))
        for job in landed:
            job.result()
    return lake.spark.createDataFrame(counts, "table_name string, rows bigint, removed bigint, blanked bigint")
