"""Tables kept current from a ball feed read as a stream.

The feed re-sends balls, corrects them later and delivers rows late. Each
micro-batch writes one folder per table, named by its epoch:

1. ``balls/epoch=N`` holds the latest version of every ball in the batch;
2. every derived table gets what the batch changes in it. A ball version that
   counts from now on has the sign +1, the earlier one it replaces -1.

A batch reads folders of earlier epochs only and overwrites its own. So one
that is replayed after a failure leaves the same files, and the tables do not
depend on batch boundaries, stops or restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.operators.deliveries import BALL_KEY, latest_balls

VERSION = ["recorded_at", "batter", "bowler", "runs", "wicket"]
BALLS_SCHEMA = T.StructType(
    [T.StructField("match_id", T.LongType()), T.StructField("innings", T.IntegerType()),
     T.StructField("seq", T.IntegerType()), T.StructField("recorded_at", T.TimestampType()),
     T.StructField("batter", T.StringType()), T.StructField("bowler", T.StringType()),
     T.StructField("runs", T.IntegerType()), T.StructField("wicket", T.IntegerType())])


@dataclass(frozen=True)
class FeedTable:
    """A table derived from the feed.

    ``rows`` takes the signed ball versions of a batch and the rows that the
    batch before it wrote, and returns the rows to write for this batch.
    """

    name: str
    schema: T.StructType
    rows: Callable[[DataFrame, DataFrame], DataFrame]


class BallFeedSync:
    """Keeps the balls and one derived table under ``root``, a folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str, table: FeedTable):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = table

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """What all batches wrote for a table, with their ``epoch``; empty before the first."""
        wide = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], wide)
        return self.spark.read.schema(wide).parquet(f"{self.root}/{name}")

    def written(self) -> DataFrame:
        """All rows of the derived table, with their ``epoch``."""
        return self.read(self.table.name, self.table.schema)

    def changes(self, epoch: int) -> DataFrame:
        """Ball versions that count since this batch (``sign`` 1) and those they replace (-1).

        Only balls of the batch's matches are looked up. Match ids grow over
        time, so their range lets the scan skip most earlier files.
        """
        balls = self.read("balls", BALLS_SCHEMA)
        new = balls.where(F.col("epoch") == epoch)
        low, high = new.agg(F.min("match_id"), F.max("match_id")).first()
        earlier = (balls.where((F.col("epoch") < epoch) & F.col("match_id").between(F.lit(low), F.lit(high)))
                   .join(new.select("match_id").distinct(), "match_id", "left_semi"))
        version, is_new = F.struct(*VERSION), F.col("epoch") == epoch
        balls = (new.unionByName(earlier).groupBy(*BALL_KEY)
                 .agg(F.max(F.when(is_new, version)).alias("now"), F.max(F.when(~is_new, version)).alias("before"))
                 .where("now is not null and (before is null or now > before)"))
        signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("ball")),
                         F.struct(F.lit(-1).alias("sign"), F.col("before").alias("ball")))
        return (balls.select(*BALL_KEY, F.inline(signed)).where("ball is not null")
                .select(*BALL_KEY, "sign", "ball.*"))

    def process(self, batch: DataFrame, epoch: int) -> None:
        """The ``foreachBatch`` function."""
        latest = latest_balls(batch, VERSION).select(*BALLS_SCHEMA.names)
        latest.write.mode("overwrite").parquet(f"{self.root}/balls/epoch={epoch}")
        last = self.written().where(F.col("epoch") == epoch - 1).drop("epoch")
        rows = self.table.rows(self.changes(epoch), last).select(*self.table.schema.names)
        rows.write.mode("overwrite").parquet(f"{self.root}/{self.table.name}/epoch={epoch}")

    def run(self, source: DataFrame, trigger: dict | None = None):
        """Go on where the last run stopped; by default process everything available, then stop."""
        query = (source.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", f"{self.root}/checkpoint")
                 .trigger(**(trigger or {"availableNow": True})).start())
        query.awaitTermination()
        return query
