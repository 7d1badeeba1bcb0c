"""Text corpus preparation for language models: filtering, deduplication, scoring and packing.

Nothing else in the library imports this package. Its operators take DataFrames of documents
(`doc_id`, `text`), pages or vectors and read only the columns they explicitly reference.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
