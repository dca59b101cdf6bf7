"""Reuse of built column expressions within one Spark application.

Building a long expression list (dozens of parsers, each many nested functions)
costs one call into the JVM per node; the lists depend only on column names, so
each builder is evaluated once per SparkContext and its Columns are reused.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_context(fn):
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        key = (id(sc._jsc) if sc is not None else None, args)
        if key not in cache:
            cache[key] = fn(*args)
        return cache[key]

    return wrapper
