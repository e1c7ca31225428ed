"""rastergrid: satellite embedding rasters turned into British National Grid cell tables on Spark.

Every step is a ``DataFrame -> DataFrame`` operator built from Spark SQL expressions, so Catalyst
can prune columns, push filters into Parquet scans and plan joins and aggregations itself. Python
runs only inside tasks for the few steps Spark has no expression for (reading well-known text and
binary polygons, k-means and PCA partial sums, the approximate neighbour graph).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
