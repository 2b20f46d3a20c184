"""reviewlake: a game-review lake on Spark.

Historical review dumps and a paged review feed flow through Bronze, Silver and
Gold tables; a per-game catalog keeps names and high-water marks so that only
new reviews are fetched and promoted; Gold feeds rating and volume reports.
Every step is a DataFrame plan or a Structured Streaming query.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
