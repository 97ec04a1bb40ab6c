"""A PySpark lakehouse for daily weather observations."""

__version__ = "0.1.0"
