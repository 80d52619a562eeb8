"""Batch jobs, with one package per subject area.

In each package, ``jobs`` contains the entry points, which read the input and publish the outputs.
Its sibling modules implement the logic as DataFrame transformations, and ``sql`` provides
equivalent reference queries for the tests.

An entry point takes the Spark session and ``data_dir``, the directory of input tables, and returns
its main result. Jobs that write output also take ``out_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
