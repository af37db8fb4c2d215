"""DataFrame transformations.

Operators that reuse an intermediate result materialize it in the shared scratch directory, so
calling one may trigger Spark jobs eagerly.
"""
