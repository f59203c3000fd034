"""Fault injection helpers that make a job fail at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickloom.sources.store import Store, Table


@contextmanager
def crash_after_writing(table: Table | None) -> Iterator[None]:
    """Inject and expect a crash right after a write to `table`; do nothing if it is None."""
    if table is None:
        yield
        return

    def wrap_with_crash(write_method):
        def write_then_crash(store, target, *args):
            write_method(store, target, *args)
            if target == table:
                raise RuntimeError("simulated crash")

        return write_then_crash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        for method_name in ("write_batch", "replace_partitions"):
            patch.setattr(
                Store, method_name, wrap_with_crash(getattr(Store, method_name))
            )
        yield


@contextmanager
def crash_during_swap(table: Table) -> Iterator[None]:
    """Inject and expect a crash between deleting a table's old partitions and writing new ones."""
    original_overwrite = Store.overwrite

    def overwrite_with_crash(store, target, df, outdated):
        original_overwrite(
            store, target, df.limit(0) if target == table else df, outdated
        )
        if target == table:
            raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Store, "overwrite", overwrite_with_crash)
        yield


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it emits its partition."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of a task")

    return df.mapInArrow(yield_then_fail, df.schema)
