"""Operators that prepare text, chat and embedding tables for language-model training.

``jobs`` runs each operator on a directory of tables. Nothing outside this package depends on it.

Unless documented otherwise, null text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, text is never
truncated, and an empty input produces an empty result. An operator that *adds* columns preserves all rows and all other
columns, and overwrites any existing column of the same name. All other operators ignore extra columns.
"""
