"""Text corpus preparation for language-model training: cleaning, deduplication, scoring, mixing and encoding.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- a null or duplicate `doc_id` is passed through, and every input row produces one output row;
- empty input produces empty output;
- other columns are never read; if they are returned, an output column overwrites any with the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
