"""Literal columns for nested Python values."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Build an array, map or struct literal of the given DDL type.

    The value is passed to Spark as a single JSON string that the optimizer constant-folds, which
    is much cheaper than building an expression for every element.
    """
    return from_json(lit(json.dumps(value)), data_type)
