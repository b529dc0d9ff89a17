"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. A document DataFrame has an integer
``doc_id`` column and a string ``text`` column. Unless an operator documents otherwise:

- other columns pass through, but output columns overwrite input columns of the same name;
- null ids sort last, and a null text is treated as having no words;
- rows with the same id and text count as one document and all receive the same result;
- texts are never truncated, and empty input produces empty output.
"""
