"""pregao: market analytics on Spark.

Intraday price bars for listed symbols are stored as a small star schema
(`symbols`, `bars`).  The library loads raw quote-provider, central-bank and
news payloads into it, and answers the dashboard's questions as DataFrame
jobs: period performance, rolling indicators, risk/return features, return
correlation, k-means clustering, macro rates and narrative prompts.

Layout:

* ``functions``  column expressions (rounding, time, text formatting)
* ``sources``    table readers and payload parsers
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs that read a data folder and return results
* ``streaming``  the checkpointed Structured Streaming ingest
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's functions to Python workers by value, so executors need
# not have the package installed for pandas UDFs and grouped functions.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
