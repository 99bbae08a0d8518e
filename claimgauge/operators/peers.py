"""Leave-one-out comparison of each group member with its peers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimgauge.functions.measures import safe_divide, total
from claimgauge.operators.joins import join_null_safe


def with_peer_bill(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``peer_avg_bill``: total ``loss`` over total ``pairs`` of the group's other rows, or null if there are none.

    Subtracting each member's values from the group totals avoids a pairwise self-join. Joining the
    totals instead of using a window avoids processing a large group in a single task.
    """
    totals = members.groupBy(*group_cols).agg(
        total("loss").alias("_loss"), F.sum("pairs").alias("_pairs")
    )
    peer_bill = safe_divide(col("_loss") - col("loss"), col("_pairs") - col("pairs"))
    return (
        join_null_safe(members, totals, group_cols)
        .withColumn("peer_avg_bill", peer_bill)
        .drop("_loss", "_pairs")
    )
