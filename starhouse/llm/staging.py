"""Writing intermediate results where every executor can read them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.session import checkpoint_root, new_run_path


class StagedTables:
    """The tables staged in a ``with staged_tables()`` block that still exist, oldest first."""

    def __init__(self):
        self._tables: list[tuple[DataFrame, str]] = []

    def keep_last(self, n: int = 1) -> None:
        """Delete all but the last ``n`` tables, once those hold everything that is still needed."""
        for df, path in self._tables[:-n]:
            folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
        self._tables = self._tables[-n:]


_STAGED: ContextVar[StagedTables | None] = ContextVar("staged", default=None)


@contextmanager
def staged_tables() -> Iterator[StagedTables]:
    """Collect the tables staged inside; those left at the end pass to the block around this one."""
    around, tables = _STAGED.get(), StagedTables()
    token = _STAGED.set(tables)
    try:
        yield tables
    finally:
        _STAGED.reset(token)
        if around is not None:
            around._tables += tables._tables


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back: computed once, lineage cut.

    The table survives lost executors, unlike a cache or a local checkpoint.  What
    was shuffled for it is needed no more, and Spark deletes such files once the
    driver has collected its garbage, so that is asked for here.
    """
    path = new_run_path(df.sparkSession, label)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    if _STAGED.get() is not None:
        _STAGED.get()._tables.append((stored, path))
    return stored


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared folder, for small tables inside loops."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def document_key(id_column: str, text_column: str):
    """64-bit key of a row's id and text; rows equal in both are one document."""
    return F.xxhash64(F.col(id_column), F.col(text_column))
