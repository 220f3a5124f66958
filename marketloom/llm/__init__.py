"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. See ``README.md`` in this directory for an overview.

The operators share three conventions. They return their input rows with the results in added columns, so duplicate
rows are preserved and empty input produces empty output. An input column with the same name as an added column is
overwritten, and all others pass through unchanged. Null text is treated as an empty string.
"""
