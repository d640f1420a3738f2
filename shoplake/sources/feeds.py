"""Feed tables as the landing step wrote them.

Each feed holds every batch of one dataset as the API sent it, plus lineage:
``ingestion_timestamp``, ``source_api``, ``dataset_name`` and ``batch_id``.
Readers take the folder that holds the tables; nothing here names a location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions.batch import is_valid_batch_id

# Feed table name for each dataset name the landing step stamps.
FEEDS = {
    "products": "product_feed",
    "users": "user_feed",
    "carts": "cart_feed",
    "product_categories": "category_feed",
}

# Fields of each dataset's records, as the feed tables hold them.
RECORD_TYPES = {
    "products": """id bigint, title string, description string, category string, brand string, sku string,
        price double, discountPercentage double, rating double, stock bigint, availabilityStatus string,
        minimumOrderQuantity bigint, warrantyInformation string, shippingInformation string, returnPolicy string,
        weight double, dimensions struct<width: double, height: double, depth: double>, thumbnail string,
        tags array<string>,
        reviews array<struct<rating: bigint, comment: string, date: string, reviewerName: string, reviewerEmail: string>>""",
    "users": """id bigint, firstName string, lastName string, email string, phone string, gender string, age bigint,
        birthDate string, address struct<city: string, state: string, country: string, postalCode: string>,
        company struct<name: string, department: string, title: string>""",
    "carts": """id bigint, userId bigint, total double, discountedTotal double, totalProducts bigint, totalQuantity bigint,
        products array<struct<id: bigint, title: string, price: double, quantity: bigint, total: double,
        discountPercentage: double, discountedTotal: double>>""",
    "product_categories": "slug string, name string, url string",
}

LINEAGE_COLUMNS = ["ingestion_timestamp", "source_api", "dataset_name", "batch_id"]


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One parquet table of the source folder."""
    return spark.read.parquet(table_path(source_dir, table))


def read_feed(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """All rows of one dataset's feed, every batch, malformed batch ids included."""
    return read_table(spark, source_dir, FEEDS[dataset])


def valid_rows(feed: DataFrame) -> DataFrame:
    """Rows whose batch id is exactly 14 digits."""
    return feed.where(is_valid_batch_id("batch_id"))


def invalid_rows(feed: DataFrame) -> DataFrame:
    """Rows to quarantine: the batch id is not exactly 14 digits."""
    return feed.where(~is_valid_batch_id("batch_id"))


class Feeds:
    """The four feeds of one source folder, read lazily."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def raw(self, dataset: str) -> DataFrame:
        return read_feed(self.spark, self.source_dir, dataset)

    def valid(self, dataset: str) -> DataFrame:
        return valid_rows(self.raw(dataset))

    @property
    def products(self) -> DataFrame:
        return self.valid("products")

    @property
    def users(self) -> DataFrame:
        return self.valid("users")

    @property
    def carts(self) -> DataFrame:
        return self.valid("carts")

    @property
    def categories(self) -> DataFrame:
        return self.valid("product_categories")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)
