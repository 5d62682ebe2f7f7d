"""Ship Python worker code by value.

Functions that run inside Spark tasks (``applyInPandas``, ``mapInPandas``)
are pickled by reference to their module by default, which requires every
executor to have this package installed. Registering the defining module
for pickling by value sends the function's code with the task instead.
"""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value in task closures."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
