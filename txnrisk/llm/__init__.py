"""Text corpus preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. A column added by
an operator replaces any input column of the same name. Intermediate tables are written to the shared
directory set by ``spark.checkpoint.dir``. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
