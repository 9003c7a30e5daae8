"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Null text is treated as an empty string,
and invalid UTF-8 bytes as U+FFFD. Operators that add columns preserve all rows and all other
columns, and overwrite columns of the same name. Nothing else in the library imports this package.
"""
