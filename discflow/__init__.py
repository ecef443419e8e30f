"""discflow: throw-by-throw analytics for a professional disc league, on Spark.

Every analysis is a function from DataFrames to a DataFrame. The building
blocks live in ``discflow.operators`` and ``discflow.functions``, the readers
and writers in ``discflow.sources``, the analyses in ``discflow.plans``, the
continuous ingest in ``discflow.streaming`` and the named jobs, each taking a
session and a folder of Parquet tables, in ``discflow.jobs``.
"""

import sys

from pyspark import cloudpickle

from discflow.config import FIELD, FieldConfig

# Pandas UDFs defined in this package are shipped to executors by value, so
# the Python workers run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["FIELD", "FieldConfig"]
