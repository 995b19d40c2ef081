"""Text preprocessing for language-model training: cleaning, deduplication, scoring and packing.

Reporting operators read only their documented columns, so extra columns may have any name.
Filtering operators (``remove_*``) preserve all input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle UDFs and their helpers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
