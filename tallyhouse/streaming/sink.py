"""An exactly-once streaming sink for warehouse tables.

Spark replays a micro-batch after a failure. To make writes idempotent, the batch ID is committed in
the same transaction as the table changes, and batches that are already committed are skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import opening_files
from tallyhouse.sources.scratch import scratch_tables
from tallyhouse.sources.warehouse import Transaction, Warehouse

# Keep state off the heap in RocksDB, and checkpoint only its changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Number of superseded versions retained for active readers when a job cleans up its own writes.
RETAINED_VERSIONS = 3


def write_to_warehouse(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``apply_batch`` on each micro-batch in a transaction.

    The checkpoint is stored in the warehouse under ``job_name``, so a restarted job resumes. With a
    trigger ``interval`` such as ``"1 minute"`` it runs until stopped; otherwise it processes the
    available data and exits. ``prepare`` transforms each raw batch before it is materialized.
    """
    spark = warehouse.spark
    last_batch_key = f"last_batch.{job_name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs its stateful operators once, even on a replay. Reading it
        # back in the main session restores adaptive execution, which stateful streams disable.
        with scratch_tables(spark, job_name) as store:
            materialized_df = store(prepare(batch) if prepare else batch)
            with warehouse.change() as txn:
                if batch_id > txn.notes.get(last_batch_key, -1):
                    apply_batch(txn, materialized_df)
                    txn.notes[last_batch_key] = batch_id
        warehouse.free_superseded(RETAINED_VERSIONS)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.root.path_of(f"streams/{job_name}"))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(process_batch)
    )
    with opening_files(spark, STATE_SETTINGS):
        return writer.start()
