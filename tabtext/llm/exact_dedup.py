"""Exact duplicates by two-pass Bloom filtering.

The first pass counts how often each filter slot is hit and packs the slots
that are hit twice or more into a Bloom filter.  A text that occurs twice has
only such slots, so the second pass lets every row outside the filter through
as unique and shuffles only the rows inside it, which are then grouped by
their full SHA-256.  A wrong filter answer costs one shuffled row, never a
wrong result.

The filter takes ``bits_per_row`` bits a row up to ``max_filter_bytes``, which
bounds the broadcast.  Beyond that size it lets more unique rows into the
shuffle, and the result stays the same.

Texts are equal when they are identical after every run of ASCII white space
is replaced by one space.  NULL counts as the empty text.  Of equal texts the
row with the smallest id stays; rows without an id come last, and of rows that
share the smallest id one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtext.llm.hot_groups import join_groups
from tabtext.runtime import cut_lineage

SPACE_RUN = r"[\x20\x09-\x0D]+"
BLOCK_BITS = 32768  # bits of one packed bitmap
SLOTS = 3  # slots of a text, all in one block


def text_sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text with its white-space runs made single spaces."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " "), 256)


def _blocks(rows: int, bits_per_row: int, max_filter_bytes: int) -> int:
    wanted = -(-rows * bits_per_row // BLOCK_BITS)
    return max(1, min(wanted, max_filter_bytes * 8 // BLOCK_BITS))


def _slots(key: Column) -> Column:
    h = F.xxhash64(key, F.lit("slot"))
    return F.array(
        *[F.shiftrightunsigned(h, 15 * k).bitwiseAND(F.lit(BLOCK_BITS - 1)) for k in range(SLOTS)]
    )


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def repeat_filter(
    keys: DataFrame, key: str, bits_per_row: int = 24, max_filter_bytes: int = 64 << 20
) -> tuple[DataFrame, int]:
    """The Bloom filter of keys that may occur twice, one packed bitmap a block, and its block count."""
    blocks = _blocks(keys.count(), bits_per_row, max_filter_bytes)
    hits = keys.select(
        _block(F.col(key), blocks).alias("block"),
        F.explode(F.array_distinct(_slots(F.col(key)))).alias("slot"),
    )
    repeated = hits.groupBy("block", "slot").agg(F.count("*").alias("hits")).where("hits > 1")
    bitmaps = repeated.groupBy("block").agg(F.bitmap_construct_agg("slot").alias("bitmap"))
    return bitmaps, blocks


def _probe(rows: DataFrame, key: str, bitmaps: DataFrame, blocks: int, flag: str) -> DataFrame:
    """Add ``flag``: whether the filter says that the key may occur twice."""
    known = F.broadcast(bitmaps.select(F.col("block").alias("__block"), F.col("bitmap").alias("__bitmap")))
    joined = rows.join(known, _block(F.col(key), blocks) == F.col("__block"), "left")

    def is_set(slot: Column) -> Column:
        byte = F.substring(F.col("__bitmap"), F.shiftright(slot, 3).cast("int") + 1, F.lit(1))
        value = F.conv(F.hex(byte), 16, 10).cast("int")
        return F.getbit(value, slot.bitwiseAND(F.lit(7)).cast("int")) == 1

    found = F.col("__bitmap").isNotNull() & F.forall(_slots(F.col(key)), is_set)
    return joined.withColumn(flag, F.coalesce(found, F.lit(False))).drop("__block", "__bitmap")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **filter_size) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are read once; what follows works on saved ids and hashes.  Other
    columns of ``docs`` are ignored, whatever their names.
    """
    keys = cut_lineage(
        docs.select(F.col(id_col).alias("id"), text_sha256(F.col(text_col)).alias("text_sha256")).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    bitmaps, blocks = repeat_filter(keys, "text_sha256", **filter_size)
    probed = _probe(keys, "text_sha256", bitmaps, blocks, "suspect")
    single = probed.where("NOT suspect").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    suspects = probed.where("suspect").drop("suspect")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    groups = cut_lineage(suspects.groupBy("text_sha256").agg(first.alias("first"), F.count("*").alias("group_size")))
    repeated = join_groups(suspects, groups, "text_sha256", "group_size").select(
        "id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )
    return single.unionByName(repeated).withColumnRenamed("id", id_col)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **filter_size) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows outside the filter pass straight through.  The others are reduced to
    one row per text, first inside each task, so a text that fills a third of
    the table sends one row per task.
    """
    columns = docs.columns
    keyed = docs.withColumn("__sha", text_sha256(F.col(text_col)))
    bitmaps, blocks = repeat_filter(cut_lineage(keyed.select("__sha")), "__sha", **filter_size)
    probed = _probe(keyed, "__sha", bitmaps, blocks, "__suspect")
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    order = F.struct(F.col(id_col).isNull(), F.col(id_col))
    stay = probed.where("__suspect").groupBy("__sha").agg(F.min_by(row, order).alias("row"))
    return probed.where("NOT __suspect").select(*[F.col(f"`{c}`") for c in columns]).union(
        stay.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(columns)])
    )
