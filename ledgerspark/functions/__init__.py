"""Row-level expressions that use only Spark's built-in functions.

``money`` and ``accounting`` take and return SQL strings, for use in ``selectExpr`` and ``expr``.
``cleaning`` and ``delimited`` take and return ``Column`` objects.
"""
