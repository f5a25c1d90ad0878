"""Ingest a discussion forum from its JSON feed and analyse it with Spark."""

__version__ = "0.1.0"
