"""Predefined jobs over a dataset (see :mod:`signalstate.sources.dataset`), grouped by domain.

Every public function in a ``jobs`` module takes ``(spark, data_dir)`` and returns a DataFrame.
Intermediate tables are written to a new directory under ``spark.checkpoint.dir``. A job that can
be expressed in SQL has a reference ``.sql`` file of the same name next to its module; the tests
compare the two results.
"""
