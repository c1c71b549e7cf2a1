"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame with ``doc_id`` (an integer) and ``text``, and reads no other column unless
its docstring says so, so extra input columns cannot cause name collisions. Unless stated otherwise,
null text is treated as empty, every input row produces one output row (including duplicates and
rows with a null id), and empty input produces an empty result.
"""
