"""Join shapes that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mrrkit.operators.partitions import deal

#: Parts into which the rows of one key are dealt to be numbered.
PARTS = 32


def left_match(left: DataFrame, right: DataFrame, keys: list[str], parts: int | None = None) -> DataFrame:
    """Left outer equi-join written as (inner join) UNION ALL (left anti join).

    The result equals ``left.join(right, keys, "left")`` (right columns are
    NULL on unmatched rows, NULL keys never match).  The split matters at
    scale: adaptive execution can split a skewed partition on either side of
    an inner join, but on a left outer join only the left side.  A hot key on
    the right (many copies of one invoice, say) would otherwise land in a
    single task.  The anti join only needs the distinct right keys, which a
    partial aggregate shrinks before the shuffle.

    Both joins read one shuffle of the left side, so it is computed once.  For
    that the keys travel as one struct, which is never NULL itself: Spark would
    filter NULL keys out for the inner join alone, and two shuffles that differ
    in a filter cannot be shared.  The matched rows get new columns for the same
    reason: a union keeps the columns of its first branch as they were made.
    ``parts`` is the number of partitions for large sides.
    """
    rest = [c for c in right.columns if c not in keys]
    dealt = deal(left.withColumn("match_key", F.struct(*keys)), parts, "match_key")
    filled = right.dropna(subset=keys).select(F.struct(*keys).alias("match_key"), *rest)
    filled = deal(filled, parts, "match_key")
    matched = dealt.join(filled.hint("merge"), "match_key", "inner")
    unmatched = dealt.join(filled.select("match_key").distinct().hint("merge"), "match_key", "left_anti")
    columns = [F.col(c).alias(c) for c in left.columns + rest]
    return matched.select(*columns).unionByName(unmatched.drop("match_key"), allowMissingColumns=True)


def numbered(df: DataFrame, keys: list[str], unique: str) -> DataFrame:
    """Number the rows of each key from 1, as ``number``.

    A window over a key would sort all its rows in one task.  Here they are dealt into
    PARTS by their ``unique`` column, numbered within their part, and moved up by the sizes of the parts
    before it.  Keys may be NULL.
    """
    part = F.pmod(F.xxhash64(unique), F.lit(PARTS)).alias("part")
    dealt = df.select("*", part)
    sizes = dealt.groupBy(*keys, "part").count()
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    moved = sizes.select(
        *[F.col(k).alias(f"of_{k}") for k in keys], F.col("part").alias("of_part"),
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("moved"))
    same = F.col("part") == F.col("of_part")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"of_{key}"))
    within = F.row_number().over(Window.partitionBy(*keys, "part").orderBy(unique))
    return dealt.withColumn("within", within).join(moved, same).select(
        *df.columns, (F.col("within") + F.col("moved")).alias("number"))
