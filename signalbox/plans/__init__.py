"""Predefined queries. Each takes a SparkSession and the location of the input tables and returns a DataFrame.

Queries that persist tables also take ``output``, the root path of a store. It defaults to a new scratch
directory, which exists for the lifetime of the Spark application.

The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as reference implementations.
"""
