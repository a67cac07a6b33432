"""flightlens: a Spark-native flight-delay analytics engine.

The package turns landed JSON responses of a flight-data API into raw
document tables, loads those documents into a four-table warehouse,
answers filtered delay reports and trains a departure-delay model.  Every
operator is a function from DataFrames to DataFrames built from Spark's
built-in DataFrame, Structured Streaming and ``pyspark.ml`` APIs.
"""

__version__ = "0.1.0"
