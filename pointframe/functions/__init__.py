"""Column expressions composed entirely of Spark's built-in functions.

Building an expression requires one JVM call per node, so large static expressions are built once
and cached.
"""
