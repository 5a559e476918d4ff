"""Training-corpus preparation: language ID, duplicate removal, mixing, tokens and packing.

Operators take and return DataFrames; ``jobs`` applies them to whole tables.
Functions that run in Python workers travel with their job, so the package
has to be installed on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
