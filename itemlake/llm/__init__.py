"""Prepare a text corpus for training language models: extract, filter, deduplicate, decontaminate, tokenize and mix.

A *document* table has an integer ``doc_id`` and a string ``text``; a *page* table has ``page_id``, ``url`` and
``html``. Operators read only the columns they specify. Those that return documents pass all other columns through,
regardless of name. Texts are always processed whole, so a task's memory usage is proportional to its longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
