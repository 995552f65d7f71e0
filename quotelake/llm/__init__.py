"""Prepare text corpora for language-model training: cleaning, mixing, tokenization and archiving.

Operators take a DataFrame with `doc_id` (integer) and `text` columns, plus `lang` or `source`
where documented. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
