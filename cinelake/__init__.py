"""Cinelake: a movie data lake on Apache Spark.

Ingests a rating site's CSV files and a movie service's JSON documents, keeps a document snapshot
up to date, publishes a ratings star schema and a search feed, and analyses the result.
"""

__version__ = "0.1.0"
