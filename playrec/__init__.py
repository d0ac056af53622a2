"""playrec: game-play analytics and recommendation on Spark.

The package turns captured crawler responses and topic messages into typed
tables of users, games, libraries and friendships, ranks games by playtime,
trains factor models to recommend games, and lands and maintains topics with
Structured Streaming.  Every job is a plain function over DataFrames; the
``plans`` package holds the runnable jobs that take a Spark session and the
folder holding the tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys

from pyspark import cloudpickle

# Python functions that run in executors (the pandas UDFs of the factor and
# page operators) are shipped by value, so executors need no installed copy
# of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
