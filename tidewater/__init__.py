"""tidewater: a Spark-native sales lakehouse.

Loads shop extracts (customers, products, orders, order lines, events) into
typed, partitioned tables, keeps them current for many tenants with
incremental loads, merges and audits, reports on daily activity, purchases
and customer revenue, and exports validated results as JSON.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst can prune columns, push filters into the
Parquet scan and pick join strategies at run time.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
