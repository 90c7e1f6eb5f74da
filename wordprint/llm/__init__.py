"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions:

- Each input row produces one output row. Ids are only labels, so they may be null or duplicated.
- Texts are never truncated, and a null text is treated as empty unless documented otherwise.
- Operators that add columns overwrite input columns of the same name and pass the rest through.
  Operators that return their own schema ignore any columns they do not reference.
"""
