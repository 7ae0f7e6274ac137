"""Words of whole texts, read as bytes inside Arrow tasks, and tables kept between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.session import new_work_dir

_UPPER = bytes(range(0x41, 0x5B))
#: Lower-cases A-Z and leaves every other byte.
LOWER = bytes.maketrans(_UPPER, _UPPER.lower())
#: Lower-cases A-Z and turns every ASCII byte but letters and digits into a space.
WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in LOWER)


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so that later steps never repeat its work."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_batches(batches: Iterator[pa.RecordBatch], text: str, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text; a longer text has a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def texts(batch: pa.RecordBatch, text: str) -> list[bytes]:
    """The texts of a batch as UTF-8; null is empty."""
    return [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]


def map_texts(docs: DataFrame, keep: list[str], text: str, fields: str,
              start: Callable[[], Callable[[list[bytes]], list]], portion: int = 4_000_000) -> DataFrame:
    """The ``keep`` columns of every row, followed by ``fields`` computed from its whole text.

    ``start`` runs once in each task and returns a function from texts to one
    list or array for each field, for about ``portion`` bytes of text at a time. No other column of ``docs`` is read, so
    their names can't clash with the fields.
    """
    rows = docs.select(*keep, docs[text].alias("__text"))
    schema = f"{rows.drop('__text').schema.simpleString()[7:-1]},{fields}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in text_batches(batches, "__text", portion):
            made = compute(texts(batch, "__text"))
            names = [*keep, *(f.split(":")[0].strip() for f in _split(fields))]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), *map(_array, made)], names=names)

    return rows.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, text: str, start: Callable[[], Callable[[list[bytes]], np.ndarray]]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text the function that ``start`` returns marks as kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = start()
        for batch in text_batches(batches, text):
            yield batch.filter(pa.array(keep(texts(batch, text)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def repeated(df: DataFrame, times: str, portion: int = 10_000) -> DataFrame:
    """Every row as often as its column ``times`` says, without that column; no array grows with the number."""
    portions = F.explode(F.expr(f"sequence(0L, (`{times}` - 1) div {portion})"))
    copies = F.explode(F.expr(f"sequence(1L, least({portion}L, `{times}` - {portion} * __portion))"))
    return df.withColumn("__portion", portions).withColumn("__copy", copies).drop("__portion", "__copy", times)


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def _split(fields: str) -> list[str]:
    """Top-level fields of a ``name:type`` list."""
    out, depth = [""], 0
    for c in fields:
        depth += (c == "<") - (c == ">")
        if c == "," and not depth:
            out.append("")
        else:
            out[-1] += c
    return out
