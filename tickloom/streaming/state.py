"""Table-backed streaming state, persisted between micro-batches."""

from pyspark.sql import DataFrame

from tickloom.sources.store import Store, Table


def load(store: Store, table: Table, batch_id: int) -> DataFrame:
    """Load the state saved by the previous batch from a table partitioned by batch ID."""
    return store.read_batch(table, (batch_id - 1) % 2)


def save(store: Store, table: Table, df: DataFrame, batch_id: int) -> None:
    """Save state for the next batch.

    Writes alternate between two partitions, so old state does not accumulate and a retried
    batch can still read the state it started from.
    """
    store.write_batch(table, df, batch_id % 2)
