"""Latest-row-per-key merges: the core of every keyed table and upsert.

"Latest" is decided by an explicit ordering expression, never by arrival
order in a partition.  The merge is one grouped aggregate that keeps the
greatest ``struct(order, row)``, so whole rows stay together (NULLs overwrite)
and rows repeated many times under one key are combined map-side before the
shuffle instead of being sent to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                   columns: list[str] | None = None) -> DataFrame:
    """For each key, the row with the greatest ``order`` (compared left to right).

    NULL key values form their own group.  Output: ``columns`` (default all
    columns of ``df``) in their original order.  Ties on ``order`` between
    different rows are broken by the remaining columns, deterministically.
    """
    columns = columns or df.columns
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c).alias(c) for c in rest])
    merged = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return merged.select(*[F.col(c) if c in keys else F.col(f"_latest.`{c}`").alias(c)
                           for c in columns])

