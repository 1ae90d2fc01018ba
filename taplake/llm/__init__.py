"""Operators that turn a web corpus into training data for language models.

They take DataFrames and return one keyed by the input's id. Nothing else in the library depends on them.

Conventions shared by all operators:

- An operator reads only its required columns, so extra input columns cannot cause name collisions.
- Rows with a null id are ignored. Rows are deduplicated by id, keeping the one whose content sorts last.
- Null text is treated as an empty string, and long text is never truncated.
- Empty input produces an empty result with the normal output schema.

Intermediate results are stored as Parquet in the cluster's shared folder, so losing an executor reruns only its tasks.
"""
