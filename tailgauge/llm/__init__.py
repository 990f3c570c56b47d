"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with a ``text`` column, and most also require ``doc_id``. Null text
is treated as empty. Operators that add columns overwrite input columns of the same name and
preserve the rest. Nothing else in the library depends on this package.
"""
