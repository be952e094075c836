"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with each job,
so executors need numpy, pyarrow and the tokenizer libraries, but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
