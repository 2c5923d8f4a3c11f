"""Dense global numbering of a DataFrame in a sort order, without a single-partition window."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordcast.session import reuse

_LOCAL_BITS = 33


def with_global_rank(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total order ``order``.

    The rows are range-partitioned and sorted, each row gets its position inside its
    partition, and a prefix sum over the per-partition row counts (one small number per
    partition, gathered on the driver) turns that into a global position. The order must
    be total (no ties); the numbers then do not depend on where the ranges were cut.
    """
    ordered = reuse(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
    )
    counts = dict(ordered.groupBy("_part").count().collect())
    if not counts:
        return df.withColumn(name, F.lit(None).cast("bigint")).limit(0)
    parts = sorted(counts)
    starts = [0] + list(accumulate(counts[p] for p in parts))[:-1]
    offset = F.create_map(*[x for p, s in zip(parts, starts) for x in (F.lit(p), F.lit(s))])
    local = F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    return ordered.select(*df.columns, (offset[F.col("_part")] + local).alias(name))
