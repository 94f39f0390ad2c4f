"""Column expressions: tokenisers, vector arithmetic and the shard hash.

Everything here returns a ``Column`` built from Spark's own functions, so
it runs inside the JVM with no Python worker.
"""
