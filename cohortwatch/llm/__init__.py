"""Text corpus preparation for language-model training: extract, filter, deduplicate, mix and tokenise.

Each operator is a module of DataFrame transformations. ``jobs`` applies them to the tables in a data folder.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed. For this to work, its modules
# must import individual names from one another rather than whole modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
