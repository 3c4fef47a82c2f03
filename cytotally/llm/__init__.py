"""Operators that turn web pages, documents and conversations into language-model training data.

Nothing else in the library depends on this subpackage. Unless an operator documents otherwise:

- Null text is treated as an empty string, and texts of any length are processed without truncation.
- Null ids, languages and sources are treated as regular values.
- Each input row produces its own result, so duplicate rows produce duplicate results.
- Empty input produces an empty result with the usual schema.
- Columns that an operator does not reference are ignored, regardless of their names.
"""
