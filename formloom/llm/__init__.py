"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and sharding.

The operators read the ``doc_id`` and ``text`` columns, plus ``source``, ``lang`` or ``url`` where documented.
Unless a docstring says otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and long texts are never truncated.
- Every row counts as a document, even if it duplicates another row or has a null ``doc_id``.
- Empty input produces an empty result with the usual schema.
- Other columns pass through regardless of name, except that a result column replaces an input column of the same name.

Nothing else in the library imports this package.
"""
