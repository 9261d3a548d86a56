"""Column-level helpers built from Spark built-in functions."""
from vatio.functions.truthy import py_truthy, json_type

__all__ = ["py_truthy", "json_type"]
