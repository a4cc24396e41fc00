"""runway: flight-delay warehouse, analytics and delay models on Apache Spark.

The package is organised by what a data team touches:

- ``sources``   reading raw exports and writing bronze/silver/gold tables, CSV reports
- ``functions`` column expressions (date parsing, delay bands, airport classes, ...)
- ``operators`` reusable DataFrame operators (cleaning, joins, global ordering, statistics)
- ``plans``     the jobs themselves: warehouse load, reports, profiles, evaluation, features
- ``ml``        fitted feature preparation and delay classifiers built on ``pyspark.ml``
- ``streaming`` incremental aggregation of flight exports with Structured Streaming
"""

__version__ = "0.1.0"
