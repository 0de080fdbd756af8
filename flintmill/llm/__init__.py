"""Operators that turn a raw corpus into training data for language models.

A corpus is any table with an integer id column and a text column. Every operator returns its input rows with
result columns appended, and all of them handle edge cases the same way:

* Null text is treated as an empty string, and long texts are never truncated.
* Other columns pass through, unless a result column of the same name overwrites them.
* Ids may be null or duplicated. Rows with the same id and text get the same result.
* Empty input produces an empty table with the output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the batch functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
