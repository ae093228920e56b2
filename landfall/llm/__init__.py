"""Jobs that prepare text for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables.  Task code is pickled by value, so executors
need numpy, pandas, pyarrow and the tokenizer libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
