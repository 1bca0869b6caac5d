"""Keeping columns that operators add for a while apart from the caller's."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def own_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets an operator on rows add and drop columns whose names begin with "_".
    The caller's columns of such names are out of the way until it is done."""

    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        # More blanks than any name begins with, so that no name is taken.
        blanks = " " * (1 + max(len(c) - len(c.lstrip(" ")) for c in docs.columns))
        hidden = {c: blanks + c for c in docs.columns if c.startswith("_")}
        found = operator(docs.withColumnsRenamed(hidden), *args, **kwargs)
        return found.withColumnsRenamed({new: old for old, new in hidden.items()})

    return run
