"""Jobs that prepare text corpora for training language models.

Text operators take a DataFrame with ``doc_id`` (long) and ``text`` columns. Each has a corresponding job that reads its
input tables from a data directory. The rest of the library does not depend on this package.
"""
