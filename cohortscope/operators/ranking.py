"""Top-k flags and ordinal ranks over group-level rows.

Ties always break by the key ascending, so results do not depend on row order or on how
the rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F


def top_k_flag(metric: str, key: str, k: int, descending: bool = True) -> F.Column:
    """1 for the k groups with the highest (or lowest) non-null metric, else 0.

    It ranks all rows, like ``ordinal_rank``; several flags of one table share one pass over it.
    """
    order = F.desc_nulls_last(metric) if descending else F.asc_nulls_last(metric)
    rank = F.row_number().over(Window.orderBy(order, F.asc(key)))
    return (F.col(metric).isNotNull() & (rank <= k)).cast("int")


def ordinal_rank(metric: str, key: str, descending: bool = True) -> F.Column:
    """Rank 1..n with no ties: metric order, then key ascending.

    This is a window over all rows, so use it on group-level tables whose size is set by a
    classification (hundreds of rows), never on fact rows.
    """
    order = F.desc(metric) if descending else F.asc(metric)
    return F.row_number().over(Window.orderBy(order, F.asc(key)))
