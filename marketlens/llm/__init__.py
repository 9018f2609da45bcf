"""Preparation of text corpora for language-model training: filtering, deduplication, mixing, tokens and scoring."""

import sys

from pyspark import cloudpickle

# The functions that run on executors travel with the job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
