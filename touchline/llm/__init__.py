"""Prepare a text corpus for training language models.

The operators take a DataFrame of documents with ``doc_id`` and ``text``; some also read ``lang``
or ``source``. They select only the columns they need, so extra columns never cause name collisions.
``jobs`` applies each operator to a directory of tables. Nothing else in the library imports them.
"""
