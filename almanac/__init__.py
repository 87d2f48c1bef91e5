"""Country, prize and book-rating analytics on Apache Spark.

``functions`` contains column expressions and ``operators`` DataFrame transformations; both are table-agnostic.
``sources`` and ``sinks`` read and write tables. ``plans`` and ``streaming`` compose all of these into jobs.
"""

__version__ = "0.1.0"
