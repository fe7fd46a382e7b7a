"""Apache Spark pipelines that load fantasy baseball feeds into clean, verifiable tables."""

__version__ = "0.1.0"
