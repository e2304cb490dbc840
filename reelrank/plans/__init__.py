"""Batch jobs. Each reads its input tables from ``source``, applies the operators and returns the result.

Jobs that write tables also take a ``target`` warehouse and return the data read back from it.
Without a target, they use a scratch warehouse in the shared directory. The companion ``_sql``
modules define the same results in plain DuckDB SQL, which the tests use as a reference.
"""
