"""Operators that turn a pile of web text into training data.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables of a lake.

Modules that look inside texts word by word come in two styles.  Rule-like work
uses Spark's own functions (``words``); statistical work hands Arrow batches to
numpy inside the tasks (``arrays``), while Spark does all grouping, joining and
shuffling.
"""
