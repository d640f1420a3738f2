"""The incremental pipeline: open a batch, land it, refine it, build the star, close it.

One batch moves through the layers as a chain of Spark jobs:

1. the ledger gains an ``in_progress`` row for the batch;
2. each feed's rows of the batch replace that batch's bronze partition, and
   the cart lines and product reviews extracted from them replace theirs;
3. each silver table takes the batch's rows (one per key, ties broken by the
   output columns) through a guarded upsert, so an older batch never
   overwrites a newer one, whatever order batches land in;
4. dimensions, then facts, are computed anew for the keys that the batch's
   changes can affect (a product's facts when its category is renamed, say) and
   upserted, which rewrites only what differs; the counts go to an audit table;
5. only then is the batch marked ``completed``.

Each table is brought up to date as soon as those it is made from are, so the
dimensions don't wait for the cart lines.

A run stopped anywhere leaves the batch open; the next run picks the open
batch first and redoes it, which is safe because every step replaces or
upserts and none appends.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.operators import extract, refine, star
from shoplake.operators.latest import latest_per_key
from shoplake.operators.ledger import OPEN, next_batch
from shoplake.plans.erasure import admitted
from shoplake.plans.keyed import KeyedTable, touched
from shoplake.plans.lake import Lake
from shoplake.plans.star import SNAPSHOT_DATE, Star
from shoplake.session import scratch_dir
from shoplake.sources.feeds import FEEDS, Feeds, invalid_rows

# Silver table -> (bronze table it reads, candidate builder, key).
SILVER = {
    "products": ("products", refine.product_candidates, refine.PRODUCT_KEY),
    "product_categories": ("product_categories", refine.category_candidates, refine.CATEGORY_KEY),
    "customers": ("users", refine.customer_candidates, refine.CUSTOMER_KEY),
    "carts": ("carts", refine.cart_candidates, refine.CART_KEY),
    "cart_items": ("carts", refine.cart_item_candidates, refine.CART_ITEM_KEY),
    "product_reviews": ("products", refine.review_candidates, refine.REVIEW_KEY),
}

# Silver tables whose key may hold a null (a review without a readable time).
NULLABLE_KEYS = {"product_reviews"}

GOLD_KEYS = {
    "dim_products": ["product_id"],
    "dim_customers": ["customer_id"],
    "dim_carts": ["cart_id"],
    "fact_sales": ["sales_line_id"],
    "fact_product_reviews": ["review_id"],
}

CHANGE_COUNTS = "table_name string, inserted bigint, updated bigint, unchanged bigint"

STAGES = ("land", "silver", "dimensions", "facts")


def run_concurrently(tasks: Sequence[Callable[[], object]], workers: int = 6) -> list:
    """Submit independent Spark jobs from several threads; the scheduler interleaves their tasks.

    Each table of a stage is its own job, so small tables do not wait behind
    large ones. The first failure is raised after every task has finished.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]


#: A step of a run: the names of the steps that it needs, and what it does.
Step = tuple[Sequence[str], Callable[[], object]]


def run_when_ready(steps: dict[str, Step]) -> dict[str, object]:
    """Start each step as soon as the steps it needs have finished, and return what each gave.

    A long step thus holds up only those that build on it. Steps stand after
    those they need; needed ones that aren't listed are taken as done. A step
    whose needs failed isn't run, and the first failure is raised at the end.
    """
    started: dict[str, Future] = {}

    def run(needed: Sequence[Future], work: Callable[[], object]) -> object:
        for step in needed:
            step.result()
        return work()

    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for name, (needs, work) in steps.items():
            started[name] = pool.submit(run, [started[n] for n in needs if n in started], work)
    return {name: step.result() for name, step in started.items()}


def copied(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Copies of the tables as they are now, each computed once and written beside the others."""
    at = scratch_dir(spark, "copies")
    run_concurrently([lambda n=n, df=df: df.write.parquet(f"{at}/{n}") for n, df in tables.items()])
    return {n: spark.read.parquet(f"{at}/{n}") for n in tables}


class Stopped(RuntimeError):
    """Raised by a run asked to stop after a stage, leaving its batch open."""


def batch_clock(batch_id: str) -> dt.datetime:
    """A deterministic clock for a batch: its own snapshot time, in UTC."""
    return dt.datetime.strptime(batch_id, "%Y%m%d%H%M%S").replace(tzinfo=dt.timezone.utc)


class Pipeline:
    """Runs batches of one source folder into one lake."""

    def __init__(self, spark: SparkSession, source_dir: str, lake: Lake, snapshot_date: dt.date = SNAPSHOT_DATE):
        self.spark = spark
        self.feeds = Feeds(spark, source_dir)
        self.lake = lake
        self.snapshot_date = snapshot_date
        self.silver_tables = {t: KeyedTable(lake, "silver", t, keys, guarded=True, nullable=t in NULLABLE_KEYS) for t, (_, _, keys) in SILVER.items()}
        self.gold_tables = {t: KeyedTable(lake, "gold", t, keys) for t, keys in GOLD_KEYS.items()}
        self.inventory_status = KeyedTable(lake, "gold", "ref_inventory_status", ["inventory_risk"])

    # -- planning -------------------------------------------------------------

    def batches_in_landing_order(self) -> list[str]:
        """Valid batch ids ordered by landing time (latest ingestion over all feeds), then id."""
        order = self.landing_times().groupBy("batch_id").agg(F.max("_landed").alias("_landed")).orderBy("_landed", "batch_id")
        return [r.batch_id for r in order.collect()]

    def landing_times(self) -> DataFrame:
        """(batch_id, _landed) for each valid batch of each feed."""
        parts = [
            self.feeds.valid(d).groupBy("batch_id").agg(F.max("ingestion_timestamp").alias("_landed"))
            for d in FEEDS
        ]
        landed = parts[0]
        for p in parts[1:]:
            landed = landed.unionByName(p)
        return landed

    def quarantine_invalid(self) -> None:
        run_concurrently(
            [lambda d=d: self.lake.quarantine(admitted(self.lake, d, invalid_rows(self.feeds.raw(d))), d) for d in FEEDS]
        )

    # -- stages ---------------------------------------------------------------

    def incoming(self, batch_id: str) -> dict[str, DataFrame]:
        """The batch's rows of each dataset, in the feeds' columns."""
        return {d: self.feeds.valid(d).where(F.col("batch_id") == batch_id) for d in FEEDS}

    def schema(self, dataset: str) -> StructType:
        """Columns of the dataset's landed table."""
        return self.feeds.raw(dataset).schema

    def land(self, batch_id: str) -> None:
        run_when_ready(self._landing(batch_id))

    def _landing(self, batch_id: str) -> dict[str, Step]:
        rows = {d: admitted(self.lake, d, df) for d, df in self.incoming(batch_id).items()}
        steps = {f"landed {d}": ((), lambda d=d, df=df: self.lake.replace_batch(df, d, batch_id)) for d, df in rows.items()}
        for table, dataset, children in (("cart_items", "carts", extract.cart_items), ("product_reviews", "products", extract.product_reviews)):
            steps[f"landed {table}"] = [f"landed {dataset}"], lambda t=table, d=dataset, children=children: self.lake.replace_batch(
                children(self.bronze(d, batch_id)), t, batch_id
            )
        return steps

    def bronze(self, dataset: str, batch_id: str) -> DataFrame:
        return self.lake.bronze_batch(dataset, self.schema(dataset), batch_id)

    def _refining(self, batch_id: str, clock: dt.datetime) -> dict[str, Step]:
        def refine_one(table: str) -> None:
            bronze_table, candidates, keys = SILVER[table]
            rows = latest_per_key(candidates(self.bronze(bronze_table, batch_id)), keys)
            self.silver_tables[table].upsert(rows, clock, batch_id)

        return {f"refined {t}": ([f"landed {SILVER[t][0]}"], lambda t=t: refine_one(t)) for t in SILVER}

    def silver(self, table: str) -> DataFrame:
        return _rows(self.silver_tables[table])

    def gold(self, table: str) -> DataFrame:
        return _rows(self.gold_tables[table])

    def build_dimensions(self, batch_id: str, clock: dt.datetime) -> dict[str, DataFrame]:
        """Bring the dimensions up to date with what the batch changed in the refined tables; returns the rows stored."""
        return run_when_ready(self._dimensions(batch_id, clock))

    def _dimensions(self, batch_id: str, clock: dt.datetime) -> dict[str, Step]:
        changed = lambda table: (self.silver_tables[table].changes(batch_id), SILVER[table][2])

        def products() -> DataFrame:
            rows = touched(self.silver("products"), changed("products"), changed("product_categories"))
            return star.dim_products(rows, self.silver("product_categories"))

        dims = {
            "dim_products": (["refined products", "refined product_categories"], products),
            "dim_customers": (["refined customers"], lambda: star.dim_customers(touched(self.silver("customers"), changed("customers")))),
            "dim_carts": (["refined carts"], lambda: star.dim_carts(touched(self.silver("carts"), changed("carts")))),
        }
        return self._upserts(dims, batch_id, clock)

    def _upserts(self, tables: dict[str, Step], batch_id: str, clock: dt.datetime) -> dict[str, Step]:
        """Steps that store the rows which the given ones compute."""
        return {t: (needs, lambda t=t, rows=rows: self.gold_tables[t].upsert(rows(), clock, batch_id)) for t, (needs, rows) in tables.items()}

    def build_facts(self, batch_id: str, clock: dt.datetime) -> dict[str, DataFrame]:
        """Bring the facts up to date: changed lines and reviews, and those of changed products and carts; returns the rows stored."""
        stored = run_when_ready(self._facts(batch_id, clock))
        return {t: rows for t, rows in stored.items() if t in self.gold_tables}

    def _facts(self, batch_id: str, clock: dt.datetime) -> dict[str, Step]:
        changed = lambda table: (self.silver_tables[table].changes(batch_id), SILVER[table][2])
        changed_dim = lambda table: (self.gold_tables[table].changes(batch_id), GOLD_KEYS[table])

        def sales() -> DataFrame:
            lines = touched(self.silver("cart_items"), changed("cart_items"), changed_dim("dim_products"), changed_dim("dim_carts"))
            return star.fact_sales(lines, self.gold("dim_carts"), self.gold("dim_products"), self.snapshot_date)

        def reviews() -> DataFrame:
            rows = touched(self.silver("product_reviews"), changed("product_reviews"), changed_dim("dim_products"))
            return star.fact_product_reviews(rows, self.gold("dim_products"))

        facts = {
            "fact_sales": (["refined cart_items", "dim_products", "dim_carts"], sales),
            "fact_product_reviews": (["refined product_reviews", "dim_products"], reviews),
        }
        status = lambda: self.inventory_status.upsert(star.ref_inventory_status(self.spark), clock, batch_id)
        return self._upserts(facts, batch_id, clock) | {"ref_inventory_status": ((), status)}

    def count_changes(self, batch_id: str) -> None:
        """Keep how many rows of each star table the batch added, altered and left as they were."""
        def count(table: str) -> tuple:
            made = self.gold_tables[table].changes(batch_id).agg(F.count_if("inserted").alias("inserted"), F.count_if(~F.col("inserted")).alias("updated")).first()
            return table, made.inserted, made.updated, self.gold(table).count() - made.inserted - made.updated

        counts = run_concurrently([lambda t=t: count(t) for t in GOLD_KEYS])
        self.lake.replace_batch(self.spark.createDataFrame(counts, CHANGE_COUNTS), "star_changes", batch_id)

    # -- runs -------------------------------------------------------------------

    def run_batch(self, batch_id: str, clock: dt.datetime | None = None, stop_after: str | None = None) -> None:
        """Take one batch through every layer; ``stop_after`` names a stage after which nothing more is done."""
        clock = clock or batch_clock(batch_id)
        self.lake.ledger_open([batch_id], clock)
        stages = [self._landing(batch_id), self._refining(batch_id, clock), self._dimensions(batch_id, clock), self._facts(batch_id, clock)]
        last = stop_after or STAGES[-1]
        run_when_ready({name: step for stage in stages[: STAGES.index(last) + 1] for name, step in stage.items()})
        if last == STAGES[-1]:
            self.count_changes(batch_id)
        if stop_after:
            raise Stopped(f"stopped after {stop_after}")
        self.lake.ledger_complete([batch_id], clock)

    def backfill(self, stops: dict[str, str] | None = None) -> list[str]:
        """Run every valid batch in landing order, resuming from the ledger after any stop."""
        stops = dict(stops or {})
        self.quarantine_invalid()
        self.lake.ledger_init()
        order = self.batches_in_landing_order()
        done: set[str] = set()
        while len(done) < len(order):
            pending = self.open_batch()
            batch = pending if pending is not None else next(b for b in order if b not in done)
            try:
                self.run_batch(batch, stop_after=stops.pop(batch, None))
                done.add(batch)
            except Stopped:
                continue
        return order

    def open_batch(self) -> str | None:
        """The newest open batch of the ledger, if any."""
        ledger = self.lake.ledger()
        if ledger is None:
            return None
        open_rows = ledger.where(F.col("status") == OPEN).orderBy(
            F.col("created_timestamp").desc(), F.col("batch_id").desc()
        ).limit(1).collect()
        return open_rows[0].batch_id if open_rows else None

    def run_next(self, clock: dt.datetime) -> str:
        """Scheduled entry point: choose the next batch from the ledger, run it, close it."""
        ledger = self.lake.ledger_init()
        chosen = next_batch(self.spark, ledger, clock).first()
        self.run_batch(chosen.batch_id, clock=clock)
        return chosen.batch_id

    # -- comparison -------------------------------------------------------------

    def tables(self) -> dict[str, DataFrame]:
        names = {"silver_categories" if t == "product_categories" else f"silver_{t}": table for t, table in self.silver_tables.items()}
        return {name: table.read() for name, table in (names | self.gold_tables).items()}


def _rows(table: KeyedTable) -> DataFrame:
    df = table.read()
    if df is None:
        raise RuntimeError(f"{table.path} has never been written")
    return df.drop("created_timestamp", "updated_timestamp")


def expected_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The same tables computed over all valid batches at once; refined tables are written down, as the star reads them again."""
    s = Star(spark, source_dir)
    refined = ("silver_products", "silver_categories", "silver_customers", "silver_carts", "silver_cart_items", "silver_product_reviews")
    for name, stored in copied(spark, {n: getattr(s, n) for n in refined}).items():
        setattr(s, name, stored)
    return {
        "silver_products": s.silver_products,
        "silver_categories": s.silver_categories,
        "silver_customers": s.silver_customers,
        "silver_carts": s.silver_carts,
        "silver_cart_items": s.silver_cart_items,
        "silver_product_reviews": s.silver_product_reviews,
        "dim_products": s.dim_products,
        "dim_customers": s.dim_customers,
        "dim_carts": s.dim_carts,
        "fact_sales": s.fact_sales,
        "fact_product_reviews": s.fact_product_reviews,
    }


def symmetric_difference(a: DataFrame, b: DataFrame, ignore: Sequence[str] = ("created_timestamp", "updated_timestamp")) -> int:
    cols = [c for c in b.columns if c not in ignore]
    left = a.select(*cols)
    right = b.select(*cols)
    return left.exceptAll(right).count() + right.exceptAll(left).count()


def table_report(spark: SparkSession, actual: dict[str, DataFrame], expected: dict[str, DataFrame],
                 ignore: Sequence[str] = ("created_timestamp", "updated_timestamp")) -> DataFrame:
    """One row per table: its rows and how many differ from the expected state.

    Equal rows of both sides meet in one group, so each side is computed once.
    """
    def compare(name: str) -> tuple:
        cols = [c for c in expected[name].columns if c not in ignore]
        sides = [df.select(*cols, F.lit(n).alias("n_actual"), F.lit(1 - n).alias("n_expected")) for df, n in ((actual[name], 1), (expected[name], 0))]
        groups = sides[0].unionAll(sides[1]).groupBy(*cols).agg(F.sum("n_actual").alias("n_actual"), F.sum("n_expected").alias("n_expected"))
        found = groups.agg(F.sum("n_actual").alias("rows"), F.sum(F.abs(F.col("n_actual") - F.col("n_expected"))).alias("differing")).first()
        return name, found.rows or 0, found.differing or 0

    counts = run_concurrently([lambda name=name: compare(name) for name in expected])
    return spark.createDataFrame(counts, "table_name string, rows bigint, differing_rows bigint")
