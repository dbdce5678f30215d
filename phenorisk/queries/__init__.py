"""Read-only entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries expressible in SQL have an independent implementation in ``sql/<name>.sql``, and the tests compare the two.
"""
