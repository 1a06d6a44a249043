"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import checkpoint_root, run_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Python tasks work through a record batch in slices of about this many characters.
SLICE_CHARS = 4_000_000


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then reread files that every executor reaches, so a lost executor costs no recomputation.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint in the shared folder, for small tables that loops build on."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def remainder(doc_id: str | Column, parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to: CRC-32 of its id as text, modulo ``parts``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string")) % parts


def held_out(doc_id: str | Column, parts: int, fold: int = 2) -> Column:
    """Whether a document is kept out of training; a null id is not held out."""
    return F.coalesce(remainder(doc_id, parts) == fold, F.lit(False))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows with about ``size`` bytes of text (a longer text stands alone)."""
    lengths = batch.column(column)
    lengths = pc.fill_null(pc.binary_length(lengths), 0).to_pylist()
    start = total = 0
    for i, length in enumerate(lengths):
        if total and total + length > size:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += length
    if start < len(lengths):
        yield batch.slice(start)


def grouped_apart(df: DataFrame, keys: list[str], *totals: Column) -> DataFrame:
    """Aggregate by ``keys`` such that a later join on them shuffles both sides.

    Grouping by a hash beside the keys partitions the result by more than the keys. Adaptive execution can
    then split a hot key in the join, which it can't when one side keeps the partitioning of its aggregate.
    """
    return df.groupBy(F.xxhash64(*keys).alias("__apart"), *keys).agg(*totals).drop("__apart")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted record batches so that rows with equal ``keys`` never lie in two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[batch.num_rows - 1] for k in keys]
        same = pc.equal(batch.column(keys[0]), last[0])
        for k, value in zip(keys[1:], last[1:]):
            same = pc.and_(same, pc.equal(batch.column(k), value))
        start = same.index(pa.scalar(True)).as_py()
        if start or held and any(held[-1].column(k)[0] != v for k, v in zip(keys, last)):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
