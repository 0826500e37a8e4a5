"""Training data preparation for language models: filtering, deduplication, scrubbing, scoring, mixing and packing.

Operators take a DataFrame of documents with a ``text`` column and, where documented, a ``doc_id``. Unless
stated otherwise, an operator preserves all input rows and columns and adds its output columns, replacing
any of the same name. Null text is treated as empty, and invalid UTF-8 as replacement characters.
Each text is loaded in full, so the longest one determines a task's memory requirement.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers in all submodules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
