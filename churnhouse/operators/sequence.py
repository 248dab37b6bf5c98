"""Numbering rows within a key without gathering a hot key in one task.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key
to one task; when one key holds a third of the data, that task is the whole
job. Here a key's rows are cut into blocks: by a coarse ordering column (for
invoices, the issue day) and, within it, by ranges of the first tie-break
column (for invoices, ranges of invoice ids). The numbering is done in two
steps that never hold more than one block in a task:

1. Block sizes are counted per ``(key, block)`` (an aggregation that combines
   partially before its shuffle), and each block's offset is the running sum
   of the sizes of the key's earlier blocks. That window holds one row per
   block of a key: days of the calendar times id ranges, not data rows.
2. Rows are numbered within their block and shifted by the block's offset.

Only copies of one row (equal in key, day and id) always share a block. Blocks
are counted first; the rows of those that still hold more than a task should are
collapsed to one row and a count each, numbered by running sums of the counts, and
repeated afterwards, in portions spread over tasks.

Every step is deterministic, so a recomputed partition (after a lost
executor) numbers its rows the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from churnhouse.session import materialize

# Block value given to NULL block or split values; below every real value,
# so such rows come first.
_NULL_BLOCK = -(2**62)
# Copies of a row that one task repeats at a time.
PORTION = 10_000


def number_within(
    df: DataFrame,
    key: str,
    block: str,
    tiebreak: Sequence[Column],
    out: str,
    split: str | None = None,
    split_size: int = 100_000,
    block_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``key`` in order of the date column
    ``block`` (NULL first) then ``tiebreak``. Rows equal in all of them take
    their numbers in any order; NULL keys form one group.

    ``split`` names a numeric column that ``tiebreak`` orders by first
    (ascending, NULL first); blocks are then also cut into ranges of
    ``split_size`` of its values. Blocks of more than ``block_rows`` rows are
    numbered with their copies collapsed.

    The grouping columns are plain columns computed once, so the numbering
    window and the offset join share one hash partitioning of the rows.
    """
    parts = {
        "_k": F.coalesce(F.col(key), F.lit(0).cast(df.schema[key].dataType)),
        "_kn": F.col(key).isNull(),
        "_b": F.coalesce(F.unix_date(F.col(block)).cast("bigint"), F.lit(_NULL_BLOCK)),
        "_s": F.lit(0).cast("bigint"),
    }
    if split is not None:
        parts["_s"] = F.coalesce(F.floor(F.col(split) / split_size).cast("bigint"), F.lit(_NULL_BLOCK))
    keyed = df.withColumns(parts)
    blocks = ["_k", "_kn", "_b", "_s"]
    sizes = keyed.groupBy(*blocks).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("_k", "_kn").orderBy("_b", "_s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*blocks, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    rank = Window.partitionBy(*blocks).orderBy(*tiebreak)
    crowded = materialize(sizes.filter(F.col("_size") > block_rows).select(*blocks))
    if crowded.isEmpty():
        local = keyed.withColumn("_local", F.row_number().over(rank))
    else:
        others = keyed.join(crowded, blocks, "left_anti").withColumn("_local", F.row_number().over(rank))
        local = others.unionByName(_number_copies(keyed.join(crowded, blocks, "left_semi"), blocks, rank))
    joined = local.join(offsets, blocks, "inner")
    return joined.withColumn(out, (F.col("_local") + F.col("_offset")).cast("bigint")).drop(
        *blocks, "_local", "_offset"
    )


def _number_copies(rows: DataFrame, blocks: Sequence[str], rank: WindowSpec) -> DataFrame:
    """``rows`` with ``_local`` = 1, 2, ... within each block; windows hold each distinct row once."""
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    before = F.coalesce(F.sum("_copies").over(rank.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last_portion = F.floor((F.col("_copies") - 1) / PORTION)
    portions = (
        distinct.withColumn("_before", before)
        .withColumn("_portion", F.explode(F.sequence(F.lit(0).cast("bigint"), last_portion)))
        .repartition(*blocks, "_portion")
    )
    done = F.col("_portion") * PORTION
    copies = F.sequence(done + 1, F.least(done + PORTION, "_copies"))
    return portions.select(*rows.columns, "_before", F.explode(copies).alias("_copy")).select(
        *rows.columns, (F.col("_before") + F.col("_copy")).alias("_local")
    )
