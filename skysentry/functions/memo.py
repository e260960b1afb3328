"""Memoisation of rule-derived column expressions.

Turning a rule table into expressions makes thousands of calls into the JVM.
The result depends only on the rules, so it is built once per SparkContext and
reused by every query (a Column is an unresolved expression and can be used
in any number of DataFrames).
"""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column

_CACHE: dict = {}


def _freeze(value):
    if isinstance(value, Column):
        return ("column", str(value))
    if isinstance(value, list):
        return tuple(_freeze(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _freeze(v)) for k, v in value.items()))
    return value


def per_context(fn):
    """Cache ``fn``'s result per active SparkContext and (frozen) arguments."""
    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        sc = SparkContext._active_spark_context
        key = (fn.__module__, fn.__qualname__, id(sc), _freeze(list(args)), _freeze(kwargs))
        try:
            hit = key in _CACHE
        except TypeError:
            return fn(*args, **kwargs)
        if not hit:
            _CACHE[key] = fn(*args, **kwargs)
        return _CACHE[key]
    return wrapper
