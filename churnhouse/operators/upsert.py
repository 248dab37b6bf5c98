"""Keyed upserts into a stored Parquet table, without a table format.

Rows live in hash buckets of their key. A store keeps its data in folders that are
never changed once written, and a small file, the newest in ``live``, names the
folders of each bucket, the number of buckets and the schema. A merge writes new
folders first and then publishes the next such file with one rename. Whenever it
stops, readers see the store as it was before or as it is after, whole.

Each stored row carries a hash of its values. A merge compares the delivery with
the keys and hashes of the buckets it touches:

* rows whose key is new are added to their buckets; rows stored unchanged are
  skipped. This is the common case of a growing feed, and replays add nothing.
* if some key arrives with different values, the touched buckets are written
  anew: one row per key survives, the greatest by the given order, then by the
  remaining columns, so the choice is reproducible.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnhouse.session import materialize

BUCKET = "store_bucket"
ROW_HASH = "store_row_hash"
# Tasks that share the writing of one bucket, if it is large.
WRITERS = 16


class _Folder:
    """A folder on whatever file system Spark reads it from."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm, self._path = spark._jvm, path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self._path}/{name}")

    def names(self, folder: str) -> list[str]:
        if not self._files.exists(self._at(folder)):
            return []
        return sorted(entry.getPath().getName() for entry in self._files.listStatus(self._at(folder)))

    def read(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish(self, text: str, name: str) -> None:
        """Make a file appear whole; fails if another merge was faster."""
        draft = self._at(f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft)
        stream.write(text.encode())
        stream.close()
        target = self._at(name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"another merge has published {name}")


def _state(folder: _Folder) -> tuple[int, dict | None]:
    """Number and content of the newest published file."""
    published = [name for name in folder.names("live") if name.endswith(".json")]
    if published:
        return int(published[-1].removesuffix(".json")), json.loads(folder.read(f"live/{published[-1]}"))
    if any(name.startswith(f"{BUCKET}=") for name in folder.names("")):
        raise ValueError("the store has an older layout; load it anew in another folder")
    return 0, None


def _stored(spark: SparkSession, path: str, state: dict, buckets: Sequence[int] | None = None) -> DataFrame:
    schema = StructType.fromJson(state["schema"])
    wanted = state["folders"] if buckets is None else {str(b): state["folders"].get(str(b), []) for b in buckets}
    paths = [f"{path}/{folder}/{BUCKET}={bucket}" for bucket, folders in wanted.items() for folder in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored rows, or None when nothing was stored yet."""
    _, state = _state(_Folder(spark, path))
    return None if state is None else _stored(spark, path, state).drop(ROW_HASH)


def _with_hash(df: DataFrame) -> DataFrame:
    return df.withColumn(ROW_HASH, F.xxhash64(*[F.col(c) for c in df.columns]))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest), then by the
    other columns. An aggregation over a struct, so it combines partially and
    a key with many rows never gathers in one task."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.max(ranked).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in list(order) + rest]).select(*df.columns)


def merge_into_store(
    spark: SparkSession,
    path: str,
    delivery: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    buckets: int = 16,
    drop_null_keys: bool = True,
) -> DataFrame:
    """Upsert ``delivery`` into the store at ``path``; returns the stored rows.

    ``buckets`` counts for a new store; an existing one keeps its own number.
    """
    folder = _Folder(spark, path)
    version, state = _state(folder)
    columns = delivery.columns
    incoming = delivery
    if drop_null_keys:
        for k in keys:
            incoming = incoming.filter(F.col(k).isNotNull())
    incoming = materialize(_with_hash(latest_per_key(incoming, keys, order)))
    if state is None:
        state = {"buckets": buckets, "schema": incoming.schema.jsonValue(), "folders": {}}
    bucket = F.pmod(F.xxhash64(*keys), F.lit(state["buckets"])).cast("int")
    # At most one row per bucket.
    touched = [row[0] for row in incoming.select(bucket).distinct().collect()]
    current = _stored(spark, path, state, touched)
    stored_keys = current.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col(ROW_HASH).alias("_s_hash"))
    on = F.lit(True)
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    compared = incoming.join(stored_keys, on, "left")
    is_new = F.col("_s_hash").isNull()
    changed = not compared.filter(~is_new & (F.col(ROW_HASH) != F.col("_s_hash"))).isEmpty()
    if changed:
        combined = current.select(*columns).unionByName(incoming.select(*columns))
        rows = _with_hash(latest_per_key(combined, keys, order))
    else:
        rows = compared.filter(is_new).select(*columns, ROW_HASH)
    written = f"data-{uuid.uuid4().hex}"
    share = F.pmod(F.xxhash64(*keys, F.lit(1)), F.lit(WRITERS))
    rows.withColumn(BUCKET, bucket).repartition(BUCKET, share).write.partitionBy(BUCKET).parquet(f"{path}/{written}")
    for name in folder.names(written):
        if name.startswith(f"{BUCKET}="):
            number = name.partition("=")[2]
            before = [] if changed else state["folders"].get(number, [])
            state["folders"][number] = [*before, written]
    folder.publish(json.dumps(state), f"live/{version + 1:012d}.json")
    return _stored(spark, path, state).select(*columns)
