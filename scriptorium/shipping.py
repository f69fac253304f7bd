"""Shipping this package's code to Python workers.

Python UDFs are pickled with their helper functions.  Registering the
package for pickling by value sends that code with each task, so executors
need no installed copy of the package (the same effect as ``addPyFile``,
without staging an archive).
"""

from __future__ import annotations

import sys

_done = False


def ship_by_value() -> None:
    global _done
    if _done:
        return
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules["scriptorium"])
    _done = True
