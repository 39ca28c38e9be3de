"""Operators that turn raw documents, pages and chats into language-model training data.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out); ``queries`` applies them to the tables of a folder.  Texts are
split into words at the six ASCII white-space characters everywhere, which is
exactly how ``bytes.split()`` splits UTF-8, so whole texts are tokenised in C.
"""

import sys

from pyspark import cloudpickle

# Tasks receive these functions by value, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
