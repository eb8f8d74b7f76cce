"""Link a football event log to a player roster without a shared join key, and analyse the result.

``functions`` contains column expressions, ``sources`` reads and writes tables, ``operators`` and
``models`` provide DataFrame transformations, ``streaming`` updates results incrementally, and
``plans`` composes them into jobs that run on a directory of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
