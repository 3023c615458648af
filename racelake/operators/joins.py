"""Join helpers that keep skewed keys off a single task.

A broadcast join never shuffles the large side, so a key holding a third of all rows
costs nothing extra. Spark's size estimate is a guess for derived frames, so the small
side is broadcast only after its row count is checked; beyond the bound the join falls
back to a shuffle join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_bounded(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`small` with a broadcast hint when it has at most max_rows rows.

    The count combines in the tasks that read the rows.
    """
    rows = small.count()
    return F.broadcast(small) if rows <= max_rows else small


# Members of one group that a task pairs with all the others.
PAIRED_MEMBERS = 1000


def pairs_sharing(members: DataFrame, group: str, item: str, paired: int = PAIRED_MEMBERS) -> DataFrame:
    """Every two items of one group, as item and other with item < other, once for each
    group that has both. members are distinct.

    Count the pairs right after: they are then combined where they arise, and only counts
    are shuffled. A group of many items is divided into slices of about `paired` of them,
    each of which meets the whole group in a task of its own.
    """
    large = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / paired).cast("int").alias("_slices")).filter("_slices > 1")
    sized = members.select(group, item).join(broadcast_if_bounded(large), group, "left").withColumn("_slices", F.coalesce("_slices", F.lit(1)))
    one = sized.select(group, item, F.pmod(F.hash(item), "_slices").alias("_slice"))
    all_others = sized.select(group, F.col(item).alias("other"), F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"))
    return one.join(all_others, [group, "_slice"]).filter(F.col(item) < F.col("other")).select(item, "other")
