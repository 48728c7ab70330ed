"""Operators for preparing text corpora: near-duplicate and repeat removal,
quality scoring, decontamination, page extraction, web archives, chat
formatting, vector search, mixing and sharding.

Each module holds one operator as functions from DataFrames to a DataFrame;
``queries`` applies them to the tables of a corpus folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
