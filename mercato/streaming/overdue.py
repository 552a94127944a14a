"""Orders whose promised date passes without a delivery, reported as events arrive.

Each batch of events brings the orders that are still followed up to date and reports those that are due: no event
from before the promised date can still arrive once the newest event is more than ``LATENESS`` after it.  Followed
orders are a table that each batch writes anew, from the one of the batch before it, so a batch costs what its events
and the followed orders cost.  A batch that is replayed after a stop goes on from what its first attempt completed,
so a restart neither loses nor repeats a report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercato.operators.publish import complete_versions, list_names, new_version, publish
from mercato.streaming.upsert import KeptTable

LATENESS = dt.timedelta(days=30)  # at most, of any event
PLACED, DELIVERED = "placed", "delivered"

_MICROSECOND = dt.timedelta(microseconds=1)
_REPORT = "order_id string, customer_id string, purchased_at timestamp, promised_at timestamp"


def _seen(events: DataFrame) -> DataFrame:
    """What single events tell of their orders; times are in microseconds."""
    at = F.unix_micros("at")
    order = F.struct(at.alias("purchased"), F.unix_micros("promised_at").alias("promised"), "customer_id")
    return events.select("order_id", F.when(F.col("kind") == PLACED, order).alias("placed"),
                         F.when(F.col("kind") == DELIVERED, at).alias("delivered"), at.alias("last"), F.lit(False).alias("settled"))


def _limit(newest: int | None) -> int:
    """The time from which on events may still arrive."""
    return -2**63 if newest is None else newest - LATENESS // _MICROSECOND


def _follow(events: DataFrame, followed: DataFrame) -> DataFrame:
    """``followed`` orders brought up to date; ``due`` are those to report, ``finished`` those that no event can concern any more."""
    before = followed.agg(F.max("last")).first()[0]  # the order of the newest event is always followed
    seen = _seen(events).filter(F.col("last") >= _limit(before))
    newest = max((t for t in (seen.agg(F.max("last")).first()[0], before) if t is not None), default=None)
    orders = seen.unionByName(followed).groupBy("order_id").agg(
        F.max("placed").alias("placed"), F.min("delivered").alias("delivered"),  # of several deliveries the first counts
        F.max("last").alias("last"), F.bool_or("settled").alias("before"))
    # A delivery that comes before its order waits for it.
    settled = F.coalesce(F.col("placed.promised") < _limit(newest), F.lit(False))
    in_time = F.coalesce(F.col("delivered") <= F.col("placed.promised"), F.lit(False))
    return orders.select("order_id", "placed", "delivered", "last", settled.alias("settled"),
                         (settled & ~F.col("before") & ~in_time).alias("due"), (settled & (F.col("last") < _limit(newest))).alias("finished"))


def overdue_orders(events: DataFrame, path: str) -> DataFrame:
    """Process all ``events`` that have arrived; return every order reported so far.

    ``events`` is a stream of order_id, customer_id, kind (``placed`` or ``delivered``), at and promised_at, up to
    ``LATENESS`` late, in any order and repeated.  An order is reported once: when it was not delivered at or
    before its promised time, and that lies more than ``LATENESS`` before the newest event.  A later delivery does not
    take the report back.  Reports and progress are kept below ``path``.
    """
    reports = KeptTable(f"{path}/reports", ["order_id"], [F.col("purchased_at")])

    def take_in(arrived: DataFrame, number: int) -> None:
        spark, batch = arrived.sparkSession, f"{number:012d}"
        written = lambda name: [f"{path}/followed/{name}/{v}" for v in complete_versions(spark, f"{path}/followed/{name}")[:1]]
        if not written(batch):
            earlier = [at for name in list_names(spark, f"{path}/followed") if name < batch for at in written(name)]
            followed = (spark.read.parquet(earlier[-1]).filter("not finished").drop("due", "finished") if earlier
                        else _seen(arrived).limit(0))
            publish(_follow(arrived, followed), path, "followed", batch, new_version())
        due = spark.read.parquet(*written(batch)).filter("due")
        reports.add(due.select("order_id", "placed.customer_id", F.timestamp_micros("placed.purchased").alias("purchased_at"),
                               F.timestamp_micros("placed.promised").alias("promised_at")), batch)

    (events.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{path}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    return reports.read(events.sparkSession, StructType.fromDDL(_REPORT))
