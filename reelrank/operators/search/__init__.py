"""Batch top-k movie search without a cross join.

:mod:`.tiles` partitions the work into Spark tasks of bounded size and merges their results. Within a task,
:mod:`.dense` scores latent vectors, :mod:`.sparse` scores term weights, and :mod:`.shortlists` selects
the top candidates. :mod:`.approximate` reduces the work in exchange for a known loss of recall.
"""
