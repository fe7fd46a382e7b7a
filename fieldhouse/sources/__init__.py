"""Sources and sinks: feeds, landing folders, the warehouse, object stores and databases."""
