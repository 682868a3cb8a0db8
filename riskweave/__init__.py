"""riskweave: credit-risk features, behaviour sequences and product-image datasets on Spark.

Every job is a plain DataFrame plan built from ``pyspark.sql.functions`` and Spark ML, so
Catalyst prunes columns, pushes filters into the Parquet scans and plans the shuffles.
"""

__version__ = "0.1.0"
