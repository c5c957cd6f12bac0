"""Training-data operators over text documents: deduplication, scoring, mixing and packing.

Every operator takes a documents frame (``doc_id``, ``text``, ``source`` and
any further columns) and returns a DataFrame. The functions named after the
jobs at the end of each module take ``(spark, folder)`` and read the whole
``documents`` table of that folder.
"""
