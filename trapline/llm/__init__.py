"""Preparing text for language-model training: extraction, filtering, deduplication, formatting and packing.

Operators take and return DataFrames; :mod:`trapline.llm.queries` applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# The helpers that run inside tasks travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
