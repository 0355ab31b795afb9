"""roadpulse: road-sensor traffic analytics on Spark.

Lands raw sensor readings as day-partitioned Parquet, derives calendar and
weather features, trains and compares congestion classifiers with MLlib,
scores tables and live topic streams with one saved model, and answers the
monitoring dashboard's reporting queries, all as DataFrame and Structured
Streaming jobs.
"""

__version__ = "0.1.0"
