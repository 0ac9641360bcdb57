"""Running aggregates over very long ordered groups, in two levels.

A window partitioned by a key alone sends the whole group to one task. Here rows
are cut into buckets of their order value; a window runs inside each
``(key, bucket)`` (bounded by the bucket width, since the order value is unique
within a key), and the totals of earlier buckets come from a window over one
row per bucket. Sums, counts and maxima compose this way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "max": F.max}


def running(df: DataFrame, keys: list[str], order: str, values: dict[str, tuple[Column, str]],
            bits: int = 20, inclusive: bool = True) -> DataFrame:
    """Add one column per entry of ``values``: name -> (expression, 'sum' or 'max').

    Each new column aggregates the expression over the rows of the same ``keys``
    whose ``order`` is smaller (or equal, with ``inclusive``). ``order`` must be
    unique within ``keys``. An empty sum is 0; an empty maximum is null.
    """
    bucket = "_rb"
    staged = df.withColumn(bucket, F.shiftright(F.col(order), bits)).withColumns(
        {f"_rv_{n}": e for n, (e, _) in values.items()})
    totals = staged.groupBy(*keys, bucket).agg(*[_AGG[a](f"_rv_{n}").alias(f"_rt_{n}") for n, (_, a) in values.items()])
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, bucket, *[_AGG[a](f"_rt_{n}").over(earlier).alias(f"_ro_{n}") for n, (_, a) in values.items()])
    frame = (Window.unboundedPreceding, 0 if inclusive else -1)
    inside = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(*frame)
    local = staged.withColumns({f"_rl_{n}": _AGG[a](f"_rv_{n}").over(inside) for n, (_, a) in values.items()})
    joined = local.join(offsets, [*keys, bucket])
    out = {}
    for n, (_, a) in values.items():
        lo, ro = F.col(f"_rl_{n}"), F.col(f"_ro_{n}")
        if a == "sum":
            out[n] = F.coalesce(lo, F.lit(0)) + F.coalesce(ro, F.lit(0))
        else:
            out[n] = F.greatest(lo, ro)
    drop = [bucket] + [f"_r{p}_{n}" for n in values for p in ("v", "l", "o")]
    return joined.withColumns(out).drop(*drop)
