"""Preparation of text corpora for language-model training: fingerprints,
near-duplicates, repeated passages, benchmark leaks, licences, toxicity,
language, source mixing, token counts and quoted replies.

Every operator takes a DataFrame of documents and column names as parameters;
``queries`` applies each with production settings to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel by value, so workers need no copy of
# this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
