"""Corpus preparation for LLM training: filtering, near-duplicate detection, scoring, search and token files.

Nothing else in the library depends on this subpackage. Its operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as the replacement character.
- Text is always processed in full, without truncation.
- Operators that add columns preserve all rows, including duplicates, and all other columns. An input column with
  the same name as an added column is overwritten.
- Empty input produces an empty result with the usual schema.
"""
