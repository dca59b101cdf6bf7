"""nosewise: a Spark-native analytics engine for perfume prices and community sentiment.

The library turns stored profile pages, marketplace search pages, exchange-rate feeds
and raw daily snapshots into clean typed tables, warehouse dimensions and facts,
model-ready features and market analyses. Every job is a DataFrame transformation
that Spark plans and distributes; see README.md for the job list.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
