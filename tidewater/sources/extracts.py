"""Reading raw extracts stored as Parquet, one file or folder per table.

Reads are lazy and name no columns: Catalyst prunes to the columns a plan
uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def extract_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The raw extract ``table`` below ``root`` as a DataFrame."""
    return spark.read.parquet(extract_path(root, table))


class Extracts:
    """Lazy accessors for the shop extracts found below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.root, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("shop_order_lines")

    @property
    def events(self) -> DataFrame:
        return self.table("shop_events")

    @property
    def order_updates(self) -> DataFrame:
        return self.table("order_updates")

    @property
    def product_updates(self) -> DataFrame:
        return self.table("product_updates")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def tenant_sources(self) -> DataFrame:
        return self.table("tenant_sources")
