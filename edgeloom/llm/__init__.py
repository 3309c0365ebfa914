"""Operators that turn a table of documents into training data: filter, deduplicate, decontaminate, encode, pack.

A document table has an integer ``doc_id`` column and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- operators that keep the earliest document order by ``doc_id`` ascending, nulls last;
- rows with the same ``doc_id`` and ``text`` are treated as one document and all get the same result;
- other columns pass through unchanged, regardless of name, unless an output column of the same name overwrites them;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
