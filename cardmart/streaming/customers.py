"""The customer change feed applied to the Type 2 customer dimension as exports arrive.

A Structured Streaming query reads the cardholders exports in ``LoadDate``
order. Each micro-batch may hold several export days or only part of one;
the newest export day seen so far is held back until a later day arrives, and
every complete day is applied once, whole and in ascending order, with the
same Type 2 rule as the batch replay. Each micro-batch that applies days
writes a new snapshot of ``gold.Dim_Customer`` and records it in the stream's
commit log, so a replayed micro-batch neither re-applies nor skips a day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart.operators.keys import max_key_value
from cardmart.operators.scd import empty_dimension, scd2_apply
from cardmart.plans import gold as G
from cardmart.plans import silver as S
from cardmart.plans.batches import export_day
from cardmart.sources.feeds import CUSTOMER_COLUMNS
from cardmart.sources.tables import Warehouse, empty_frame, path_exists

CUSTOMER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CUSTOMER_COLUMNS])
DIM = "gold.Dim_Customer"
PENDING = "gold.stream_customer_pending"
LOG = "gold.stream_customer_commits"
LOG_SCHEMA = T.StructType(
    [T.StructField("BatchId", T.LongType()), T.StructField("FrontierDay", T.DateType()),
     T.StructField("DimVersion", T.LongType()), T.StructField("Final", T.BooleanType()),
     T.StructField("SourceBatch", T.LongType())]
)


class CustomerStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.wh = Warehouse(spark, root)
        self.spec = G.CUSTOMER_SPEC
        self.on_step: Callable[[int, str], None] | None = None

    def last_commit(self):
        if not self.wh.exists(LOG):
            return None
        return self.wh.read(LOG).orderBy(F.col("BatchId").desc()).first()

    def dimension(self) -> DataFrame:
        last = self.last_commit()
        if last is None or last["DimVersion"] is None:
            return empty_dimension(self.spark, self.spec, G._SILVER_SCHEMAS["Dim_Customer"])
        return self.wh.read_snapshot(DIM, last["DimVersion"]).select(*self.spec.columns)

    def process(self, batch: DataFrame, batch_id: int | None, final: bool = False) -> None:
        """Apply one micro-batch of the source, or with no ``batch_id`` the release of the held-back day."""
        last = self.last_commit()
        source = last["SourceBatch"] if last is not None else None
        if batch_id is not None and source is not None and batch_id <= source:
            return
        source = source if batch_id is None else int(batch_id)
        n = last["BatchId"] + 1 if last is not None else 0
        pending_prev = (
            self.wh.read_batch(PENDING, last["BatchId"])
            if last is not None and path_exists(self.spark, self.wh.batch_location(PENDING, last["BatchId"]))
            else empty_frame(self.spark, CUSTOMER_SCHEMA)
        )
        candidates = pending_prev.unionByName(batch.select(*CUSTOMER_COLUMNS)).withColumn("_day", export_day())
        frontier = candidates.agg(F.max("_day")).first()[0]
        if frontier is None and last is not None:
            frontier = last["FrontierDay"]
        if final or frontier is None:
            complete, pending = candidates, candidates.limit(0)
        else:
            complete = candidates.filter(F.col("_day") < F.lit(frontier))
            pending = candidates.filter(F.col("_day") == F.lit(frontier))
        self.wh.write_batch(pending.drop("_day"), PENDING, n)
        if self.on_step:
            self.on_step(n, "pending written")

        version = last["DimVersion"] if last is not None else None
        if complete.limit(1).count():
            dim = self.dimension()
            day_batches = S.build_silver_customers(complete, F.col("_day"), ["_day"])
            updated = scd2_apply(dim, day_batches, self.spec, key_offset=max_key_value(dim, self.spec.surrogate_key))
            self.wh.publish_snapshot(updated, DIM, n)
            version = n
        log = self.spark.createDataFrame([(n, frontier, version, final, source)], LOG_SCHEMA)
        self.wh.write_batch(log, LOG, n)

    def run(self, source_dir: str, files_per_batch: int = 1, on_step: Callable[[int, str], None] | None = None) -> None:
        """Apply every export that has landed since the last run; after a failure, call it again to resume."""
        self.on_step = on_step
        query = (
            self.spark.readStream.schema(CUSTOMER_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.wh.root}/_checkpoints/customers")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def finish(self) -> None:
        """Apply the held-back export day once all input has arrived."""
        last = self.last_commit()
        if last is not None and last["Final"]:
            return
        self.process(empty_frame(self.spark, CUSTOMER_SCHEMA), None, final=True)
