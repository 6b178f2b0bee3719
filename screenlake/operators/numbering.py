"""Number the rows of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlake.operators.joins import shuffled


def number_within(rows: DataFrame, group: list[str], order: str, name: str = "number", parts: int = 64) -> DataFrame:
    """Add ``name``: 0, 1, ... for the rows of each group, without a gap and in no meaningful order.

    A plain window would sort a whole group in one task.  Here each group is split by a
    hash of ``order``; the parts are numbered by themselves and shifted by the
    size of the parts before them.  ``order`` must tell the rows of a group apart, and
    rows with a NULL in ``group`` are left out.
    """
    split = rows.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)).cast("int"))
    sizes = split.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(order)) - 1
    numbered = split.withColumn("_own", own).join(shuffled(starts), [*group, "_part"])
    return numbered.select(*rows.columns, (F.col("_start") + F.col("_own")).alias(name))
