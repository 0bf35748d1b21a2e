"""Operators that turn raw text into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators read only their
documented columns, so other columns may have any name. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
