"""The data model: table definitions and the vocabulary of the source feeds."""
