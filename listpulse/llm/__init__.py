"""Operators that prepare a text corpus for training a language model.

Per-document operators append columns to their input. Cross-document operators read ``doc_id`` and
``text`` and return a separate table of decisions. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors only need its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
