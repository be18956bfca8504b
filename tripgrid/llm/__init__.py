"""Text corpus preprocessing for language-model training.

Nothing else in the library depends on this package. Its code is pickled by value with each task,
so executors do not need tripgrid installed. They do need NumPy and PyArrow, plus ``tokenizers`` and
``sentencepiece`` for token counting and sequence packing.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
