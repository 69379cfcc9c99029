"""Rank books by social media mentions with Spark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame
transformations, ``sources`` handles I/O, and ``plans`` and ``streaming`` compose them into jobs.
"""

__version__ = "0.1.0"
