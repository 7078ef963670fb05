"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents, pages or conversations; ``jobs`` holds
one ready-to-run function per operator over a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so a cluster needs no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
