"""Training-data operators: cleaning, deduplicating, mixing and tokenising text corpora on Spark."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
