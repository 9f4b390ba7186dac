"""tidewater: a Spark-native ingestion engine.

Loads SQL databases, paged REST APIs and object-store files into lakehouse
tables: full or cursor-based incremental reads, normalisation of nested JSON
into typed parent and child tables, and writes by append, replace, skip or
merge (delete-insert, upsert, type 2 history), with load accounting.
Every step is a Spark DataFrame plan; rows stay on the executors.
"""

import sys

__version__ = "0.1.0"

try:
    # Python helpers run inside mapInPandas tasks; ship them with the task so
    # executors need no installed copy of this package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass
