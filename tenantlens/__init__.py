"""Spark jobs for governance and usage analytics on an analytics tenant.

Jobs are defined in ``plans`` and ``streaming``. They are built from ``sources`` (readers and
writers), ``operators`` (DataFrame transformations) and ``functions`` (column expressions).
"""
