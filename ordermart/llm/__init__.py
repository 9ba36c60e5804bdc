"""Prepare a text corpus for language model training: filter, deduplicate, mix and tokenize.

Each operator reads only the columns listed in its docstring and returns a new DataFrame, so extra
columns are ignored regardless of name. Null text is treated as an empty string, text is never
truncated on read, and empty input produces empty output.

Row-level operators evaluate every row, including duplicates and rows with null ids. Operators that
compare documents need a unique id, so they treat their input as deduplicated by
`frames.deduplicate_by_doc_id`.
"""
