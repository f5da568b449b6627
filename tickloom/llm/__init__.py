"""Text corpus preparation for language model training: cleaning, deduplication, mixing, tokenization and archiving.

A document table has an integer ``doc_id`` column and a ``text`` column. Unless an operator documents otherwise:

* null text is treated as an empty string, and invalid UTF-8 bytes are treated as U+FFFD;
* documents are processed whole, so task memory is proportional to the longest document;
* every row produces a result, including rows with null or duplicate IDs, and empty input produces empty output;
* extra columns are passed through, except that an output column overwrites an input column of the same name.
"""
