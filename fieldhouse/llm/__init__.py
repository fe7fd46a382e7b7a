"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package. Its operators share these conventions:

- Null text is treated as an empty string, and long text is never truncated.
- Other columns pass through. A result column replaces an input column of the same name.
- An empty input produces an empty DataFrame with the usual output schema.
- Intermediate results are checkpointed to `spark.checkpoint.dir` to tolerate executor loss.
"""
