"""A Spark data mart for the observations, scenes and products of a radar satellite."""

__version__ = "0.1.0"
