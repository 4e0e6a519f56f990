"""Fault injection helpers that simulate a cluster failure partway through a job's writes."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from rollmark.sources.warehouse import Table, Warehouse


@contextmanager
def stopped_at(table: Table, finished: bool):
    """Inject and expect a failure after `table` is written. Remove its _SUCCESS marker unless `finished` is true."""
    original_write = Warehouse._write

    def write_and_fail(warehouse, target_table, df, label, **kwargs):
        write_result = original_write(warehouse, target_table, df, label, **kwargs)
        if target_table != table:
            return write_result
        if not finished:
            Path(warehouse.folders(table)[-1], "_SUCCESS").unlink()
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Warehouse, "_write", write_and_fail)
        yield


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return a new Warehouse on the same root to simulate a process restart."""
    return Warehouse(warehouse.spark, warehouse.root)
