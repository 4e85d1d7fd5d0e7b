"""Operators that prepare a text corpus for training a language model.

They take a table with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
null text is treated as empty, every input row produces one output row even if it is a duplicate or
has a null id, empty input produces empty output, and an output column replaces an input column of
the same name. The rest of the library does not depend on this package.
"""
