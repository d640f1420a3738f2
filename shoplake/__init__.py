"""shoplake: an incremental shop-analytics lake on Apache Spark.

Feeds of products, categories, users and carts arrive in batches. The library
lands them (bronze), refines them into current keyed state (silver), builds a
star schema (gold) and serves analytic reports, data checks, history views,
streaming jobs and a few mining and modelling jobs over the same tables.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; input and output paths are always arguments.
"""

__version__ = "0.1.0"
