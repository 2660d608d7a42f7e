"""Mixing of sources to target weights.

Every document gets a random but repeatable place in its source's order. The
mix reads each source in that order, as many times over as its target asks,
and stops in the middle of a document where the target is reached. Places are
uniform hashes, so cutting their range into equal buckets spreads even one
huge source over many tasks; sums per bucket give every bucket its start, and
only rows of one bucket are ever sorted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.joins import join_dimension
from revplan.llm.session import stored

WEIGHTS = (5, 2, 1)
SHARE_OF_ALL = 1.5
MOST_REPEATS = 2
DOCUMENTS_PER_BUCKET = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE_OF_ALL,
                   repeats: float = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and split
    ``share`` times all words by them. None gets more than ``repeats`` times
    its own size; what it can't take goes to the others by weight. In order of
    size per weight the full sources come first, so running sums tell where
    they end and what each unit of weight is then worth.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sources.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[place])
    ranked = ranked.withColumn("most", F.col("source_size") * F.lit(float(repeats)))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(onward)
    levelled = ranked.withColumn("level", level)
    worth = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return levelled.withColumn("worth", worth).select(
        "source", "source_size",
        F.least(F.col("most"), F.coalesce(F.col("worth") * F.col("weight"), F.col("most"))).alias("target"))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``size`` (its words), ``source``, ``source_size``,
    ``target`` (both of its source) and ``taken`` (words taken, repeats
    counted), one row per input row. The words taken of a source add up to its
    target, rounded to a whole word. Null and blank texts have size 0 and give
    nothing; null sources form one source; reruns give the same mix. Rows equal
    in key and text stand side by side in the order and share what the two of
    them give.
    """
    sized = stored(docs.select(
        F.col(key).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("place")))
    buckets = sized.count() // DOCUMENTS_PER_BUCKET + 1
    sized = sized.withColumn("bucket", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * buckets).cast("int"))
    sums = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    targets = source_targets(sums.groupBy("source").agg(F.sum("bucket_size").alias("source_size")))
    starts = starts.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))

    in_bucket = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size")
    running = F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    ordered = sized.withColumn("before", running).alias("d")
    joined = ordered.join(starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                          & (F.col("d.bucket") == F.col("s.bucket")))
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - rounds * F.col("source_size") - F.col("start") - F.col("before")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return joined.select("doc_id", "size", F.col("d.source").alias("source"), "source_size", "target",
                         taken.cast("long").alias("taken"), rounds.cast("int").alias("rounds"), "place")


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    seed: int = 17) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as the mix reads them.

    A source's mix is told by three values, its full rounds, the place where
    the last round stops and the words read there, so the texts stay where
    they are. The document at the stop keeps just those words; texts not
    reached are left out. Rows equal in key and text are cut alike. Blank and
    null texts go with the others around them.
    """
    taken = mix_sources(docs, key, text, source, seed)
    last_round = F.col("taken") - F.col("rounds") * F.col("size")
    stops = taken.groupBy("source").agg(
        F.max("rounds").alias("rounds"),
        F.min(F.when(last_round < F.col("size"), F.col("place"))).alias("stop"),
        F.min_by(last_round, F.when(last_round < F.col("size"), F.col("place"))).alias("words"))
    stops = stored(stops.select(F.struct("source").alias("from"), "rounds", "stop", "words"))
    place = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    rows = docs.select(F.struct("*").alias("doc"), place.alias("place"), F.struct(F.col(source).alias("source")).alias("from"))
    read = join_dimension(rows, stops, "from")
    at_stop = F.col("place").eqNullSafe(F.col("stop"))
    again = F.col("stop").isNull() | (F.col("place") < F.col("stop")) | (at_stop & (F.col("words") > 0))
    copies = F.col("rounds") + F.when(again, 1).otherwise(0)
    read = read.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    cut = at_stop & (F.col("copy") > F.col("rounds"))
    pieces = F.regexp_extract_all(F.col(f"doc.{text}"), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    start = F.array_join(F.slice(pieces, 1, F.greatest("words", F.lit(1)).cast("int")), "")
    doc = F.col("doc").withField(text, F.when(cut, start).otherwise(F.col(f"doc.{text}")))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.when(cut, F.length(start)).otherwise(F.col("doc.n_chars")).cast("long"))
    return read.select(doc.alias("doc")).select("doc.*")
