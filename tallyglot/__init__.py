"""Word-frequency analysis of multilingual text on Apache Spark."""

__version__ = "0.1.0"
