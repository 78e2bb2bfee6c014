"""Row-level helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, keep: Column, *cols: Column) -> DataFrame:
    """Rows where ``keep`` is true, projected to ``cols``.

    Written as a generator rather than a filter: the optimizer pushes a filter
    below the projection that parses a value, which would parse it twice.  Here
    the parse is computed once by the child projection and both the condition
    and the output read it."""
    packed = F.when(keep, F.array(F.struct(*cols)))
    return df.select(F.inline(packed))
