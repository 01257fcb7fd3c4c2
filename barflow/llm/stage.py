"""Intermediate results in the shared scratch folder, and samples of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.session import new_scratch_dir

#: Bits of the bitmap that marks wanted rows: 4 MB at any number of rows.
MARK_BITS = 2**25


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the folder all executors share.

    Later steps then read rows that no longer depend on earlier shuffles, so a lost executor
    costs only its own running tasks, and several steps can use them without recomputing.
    """
    path = new_scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def possible_matches(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> DataFrame:
    """The ``rows`` whose ``key`` may be a ``wanted_key``; few others, and none that is missing.

    Before a join that keeps few of many long rows, this leaves out most others where they are
    read, so they are not shuffled. Both keys are 64-bit hashes, marked in a broadcast bitmap.
    """
    bit = lambda hashed: F.pmod(hashed, F.lit(MARK_BITS)) + 1
    places = wanted.select(F.bitmap_bucket_number(bit(wanted_key)).alias("_bucket"), F.bitmap_bit_position(bit(wanted_key)).alias("_bit"))
    marks = places.groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    place = F.bitmap_bit_position(bit(key))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    looked_up = rows.withColumn("_bucket", F.bitmap_bucket_number(bit(key))).join(F.broadcast(marks), "_bucket")
    return looked_up.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns)


def with_other_columns(operator: Callable[[DataFrame], DataFrame], docs: DataFrame, used: Collection[str]) -> DataFrame:
    """``operator(docs)``, which sees only the ``used`` columns by name and keeps the others.

    The others pass through it packed into one, so they may have any name, also one that the
    operator gives to its own columns. Those that its result has too are replaced.
    """
    others = [c for c in docs.columns if c not in used]
    if not others:
        return operator(docs)
    packed = F.struct(*(F.col(f"`{c}`") for c in others)).alias("other columns")
    done = operator(docs.select(*(c for c in docs.columns if c in used), packed))
    made = [c for c in done.columns if c != "other columns"]
    taken = {c.lower() for c in made}
    return done.select(*made, *(F.col("other columns")[c].alias(c) for c in others if c.lower() not in taken))


def hash_sample(df: DataFrame, key: str, rows: int, total: int) -> DataFrame:
    """About ``rows`` of the ``total`` rows of ``df``, always the same ones, chosen by ``key``.

    Unlike an ordered limit it needs no sort, and nothing but the sample leaves a task.
    """
    share = min(1.0, rows / max(1, total))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(2**31)) < int(share * 2**31))
