"""Traffic profiles used to screen for fraud and tune rules.

All are single grouped aggregates with map-side partial aggregation and
fixed-size per-group buffers, so their cost follows the number of groups,
not the size of the busiest group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALLER = "raw_caller_number"


def top_callers_by_calls(calls: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` callers with most call rows (every row counts; NULL callers left out).

    Counts are exact: per-caller partial counts are combined map-side, and
    the final top-k keeps only ``k`` rows per task before the last merge.
    """
    return (calls.where(F.col(CALLER).isNotNull()).groupBy(CALLER)
            .agg(F.count(F.lit(1)).alias("calls"))
            .orderBy(F.col("calls").desc(), F.col(CALLER).asc()).limit(k))


def duration_quantiles(calls: DataFrame, by: str = "carrier_out",
                       quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate duration percentiles per group (rank error about 1/accuracy).

    Each reported value is a duration present in the group.  Groups with no
    duration are left out; NULL ``by`` is a group.
    """
    q = F.percentile_approx("duration", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (calls.where(F.col("duration").isNotNull()).groupBy(by)
            .agg(F.count("duration").alias("calls"), q.alias("_q"))
            .select(by, "calls", *[F.col("_q")[i].cast("int").alias(n)
                                   for i, n in enumerate(names)]))
