"""Debt-portfolio analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` the DataFrame transformations built from them, and
``sources`` the readers and writers. ``plans`` and ``streaming`` compose these into runnable jobs.
"""

__version__ = "0.1.0"
