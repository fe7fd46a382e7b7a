"""Domain-agnostic DataFrame operators driven by table definitions."""
