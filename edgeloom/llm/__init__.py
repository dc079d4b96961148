"""Operators that prepare text corpora for language-model training.

Each module holds one operator.  They take a DataFrame of documents with at
least ``doc_id`` and ``text`` and leave every other column alone.  The
package is optional: nothing else in the library needs it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors
# need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
