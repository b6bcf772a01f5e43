"""marketlake: sales, lakehouse and clickstream analytics written on the Spark DataFrame,
MLlib and Structured Streaming APIs.

Every job is a function from DataFrames (or table locations) to a lazy DataFrame, so Catalyst
plans the whole query; only sinks, model fits and stream runs start Spark jobs themselves.
"""

__version__ = "0.1.0"
