"""Text preprocessing for LLM training: filtering, deduplication, tokenisation and archives.

Unless documented otherwise, operators return every input row with their output columns added.
Existing columns with the same names are overwritten, and null text is treated as empty.

Task code is pickled by value, so executors need the third-party libraries but not this package.
That code must therefore not depend on any Dormer module outside this subpackage.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
