"""Spark jobs that clean, enrich, publish and analyze food-inspection records."""

__version__ = "0.1.0"
