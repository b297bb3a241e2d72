"""Text corpus preprocessing for language-model training. Not imported by the rest of the library.

Operators take a DataFrame with ``doc_id`` and ``text``. Row-wise operators add columns to the
input, overwriting any with the same name. Operators that compare rows return ``doc_id`` with their
results and ignore all other columns. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
