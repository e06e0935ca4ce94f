"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this package. Unless an operator documents otherwise:

* Documents require the columns ``doc_id`` and ``text``. Other columns, regardless of name, are
  ignored by reports and passed through unchanged by filters.
* Null text is treated as an empty string, and texts are never truncated. Task memory is
  proportional to a few megabytes of text or to the longest text, whichever is larger.
* Each input row produces one output row, including duplicate rows and rows with a null ID.
* Empty input produces an empty result with the usual schema.
"""
