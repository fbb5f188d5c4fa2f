"""Text corpus preparation for language model training: filtering, deduplication, decontamination and mixing.

Operators take DataFrames with ``doc_id`` and ``text``, or ``url`` and ``html``. Operators that return input rows
pass all other columns through unchanged, except that an output column overwrites an input column of the same name.

Intermediate tables are written under ``spark.checkpoint.dir``, so no result depends on a single executor's memory
or disk. ``queries`` applies each operator to a directory of tables.
"""
