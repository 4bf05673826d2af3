"""Clickstream analytics and recommendation jobs on Apache Spark.

The package turns an online shop's raw click events, catalog change log and
category tree into audited, cleaned tables, user and item features, feature
views for serving, and a truncated-SVD recommender with ranking metrics.
Every job is a DataFrame-to-DataFrame function; I/O sits at the edges.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
