"""reviewlens: turn customer reviews into structured insights with a language
model on Spark, version and evaluate the prompts, and monitor the results."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python code that runs inside tasks (the model call operator, the Unicode
# normaliser) is shipped by value, so executors need not have this package
# installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
