"""Turn a web corpus into training data for language models: filter, deduplicate, score and pack.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they preserve all input rows (including duplicates) and columns, and append their output
columns, overwriting any input columns of the same name. Null text is treated as an empty string,
text is never truncated, and an empty input produces an empty result.
"""
