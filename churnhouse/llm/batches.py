"""Arrow batches of texts: reading columns into Python and building results."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnhouse.session import shared_dir


def text_list(column: pa.Array) -> list[str]:
    """The column's texts; NULL becomes the empty text and malformed UTF-8
    bytes become replacement characters."""
    try:
        return [text or "" for text in column.to_pylist()]
    except UnicodeDecodeError:
        return [(data or b"").decode("utf-8", "replace") for data in column.cast(pa.binary()).to_pylist()]


def byte_list(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; NULL becomes the empty text."""
    return [data or b"" for data in column.cast(pa.binary()).to_pylist()]


class _Kept:
    """The one large object that a worker process keeps between its tasks, for as
    long as each task asks for it."""

    def __init__(self) -> None:
        self.key = self.value = None
        self.asked = False

    def get(self, key: str, build: Callable[[str], object]):
        self.asked = True
        if self.key != key:
            self.key = self.value = None
            self.key, self.value = key, build(key)
        return self.value

    def release_unasked(self) -> None:
        if not self.asked:
            self.key = self.value = None
        self.asked = False

    def __reduce__(self) -> str:
        # Functions sent to a worker refer to the worker's own.
        return "KEPT"


KEPT = _Kept()


def return_freed_memory() -> None:
    """Give memory that is no longer used back to the system. A worker process
    outlives its tasks and would otherwise hold the most that any of them took."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_batches(
    df: DataFrame,
    make: Callable[[], Callable[[pa.RecordBatch], Iterable[dict]]],
    schema: str,
    keep: Sequence[str] = (),
    rows: int = 2_000,
) -> DataFrame:
    """Run a function over Arrow batches of ``df`` of at most ``rows`` rows.

    ``make`` runs once per task and returns the function, so whatever it
    builds is shared by the batches of a task. The function yields column
    dictionaries, each of which becomes one batch: the columns ``keep``, typed as
    in ``df``, and those of ``schema``.
    """
    made = StructType.fromDDL(schema)
    target = StructType([df.schema[name] for name in keep] + made.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made_fields = list(to_arrow_schema(made))
        each = make()
        KEPT.release_unasked()
        return_freed_memory()
        for batch in (b.slice(first, rows) for b in batches for first in range(0, len(b), rows)):
            fields = [batch.schema.field(name) for name in keep] + made_fields
            for columns in each(batch):
                values = [columns[f.name] for f in fields]
                yield pa.RecordBatch.from_arrays(
                    [v if isinstance(v, pa.Array) else pa.array(v, type=f.type) for v, f in zip(values, fields)],
                    schema=pa.schema(fields),
                )
        return_freed_memory()

    return df.mapInArrow(run, target)


# Where each table of ``stored`` lies.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame) -> DataFrame:
    """``df``, written as Parquet in the shared folder and read from there. For tables
    of many short rows, which take several times the space in a checkpoint."""
    path = f"{shared_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once all that is made of them is stored too."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def whole_rows(docs: DataFrame, text_col: str) -> DataFrame:
    """``row``, holding all columns of ``docs`` whatever their names, and ``text``."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text_col].alias("text"))


def small(keys: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``keys``, to be broadcast if they are at most ``most`` rows, else joined as usual."""
    return F.broadcast(keys) if keys.count() <= most else keys


def with_text(rows: DataFrame, text: Column, docs: DataFrame, text_col: str) -> DataFrame:
    """The columns of ``docs`` again, with another text."""
    return rows.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
