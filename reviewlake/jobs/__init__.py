"""Runnable jobs over a lake snapshot.

Each job takes a SparkSession and the folder holding the raw tables
(`review_history.parquet`, `feed_pages.parquet`, ...), runs one step or report
of the lake over the whole tables, and returns the result as a DataFrame.
Jobs that write (Silver, Gold, the catalog, the topic) write into a fresh lake
below the cluster's shared checkpoint folder and return what they wrote.
"""
