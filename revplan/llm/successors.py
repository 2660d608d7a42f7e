"""Neighbouring rows of a large table in key order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLED_KEYS_PER_RANGE = 20


def ranges_with_guests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts dealt into ranges of keys, so that every row meets its successor in falling key order.

    Returns ``range``, ``guest``, ``key`` and ``text``, partitioned and sorted
    by them. A range is followed by a guest, the first row of the next range;
    the last range is followed by the very first row. Range ends are a hash
    sample of the keys, a few times as many as there are shuffle partitions.
    Null keys come last; rows of one key stand in the order of their texts' hash.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(lowest)).alias("key"), F.col(text).alias("text"))
    keys = rows.select("key")
    every = max(1, keys.count() // (ranges * SAMPLED_KEYS_PER_RANGE))
    sample = sorted(r["key"] for r in keys.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).distinct().collect())
    greatest = keys.agg(F.max("key")).first()[0]
    tops = sorted({*sample[::max(1, len(sample) // ranges)], greatest} - {None})
    above = F.array(*[F.lit(t) for t in tops]).cast("array<long>")
    own = F.size(F.filter(above, lambda top: top < F.col("key")))
    # The top key of a range is the successor of the range above it.
    follows = F.when(F.array_contains(above, F.col("key")), (own + 1) % max(1, len(tops)))
    both = F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")), F.struct(follows.alias("range"), F.lit(True).alias("guest")))
    dealt = rows.withColumn("at", F.explode(both)).where("at.range is not null").select("at.*", "key", "text")
    return dealt.repartition("range").sortWithinPartitions("range", "guest", F.desc("key"), F.xxhash64("text"))
