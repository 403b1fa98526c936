"""Returns of delta-hedged options between daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optlake.functions.dates import to_date

CONTRACT = ["root", "expiration", "strike", "right"]


def hedged_returns(history: DataFrame) -> DataFrame:
    """Profit of one bought option with ``delta`` shares sold against it, from each daily report to
    the contract's next one on or before expiry, in dollars per share without costs.

    Of several reports of a contract and day, the one with the largest mid counts, then the
    largest underlying mid.  A contract's history, one row per day, is ordered in one window.
    """
    daily = history.groupBy(*CONTRACT, "date").agg(F.max(F.struct("mid", "mid_right", "delta")).alias("r"))
    daily = daily.select(*CONTRACT, "date", "r.*")
    later = Window.partitionBy(*CONTRACT).orderBy("date")
    moved = daily.withColumn("next", F.lead(F.struct("date", "mid", "mid_right")).over(later))
    return (moved.where(F.col("delta").isNotNull() & (F.col("next.date") <= F.col("expiration")))
            .select(*CONTRACT, "date", F.col("next.date").alias("next_date"),
                    F.datediff(to_date("next.date"), to_date("date")).alias("days_held"), "delta",
                    (F.col("next.mid") - F.col("mid")).alias("option_change"),
                    (-F.col("delta") * (F.col("next.mid_right") - F.col("mid_right"))).alias("hedge_change"))
            .withColumn("pnl", F.col("option_change") + F.col("hedge_change")))
