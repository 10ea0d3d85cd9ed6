"""Mix sources to target weights by thresholds on a hash of each document.

Every source gets a budget of words.  A histogram of words by source and hash
bucket shows in which bucket the budget is used up; only that bucket is split
further, until the threshold lies between two documents.  A document is taken if
its hash is below its source's threshold, so nothing is sorted, reruns agree, and
a larger budget keeps all that a smaller one took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from likeness.llm.frames import written

#: Hash bits that each histogram looks at.
BITS = 10
#: Bits of the hash in all.
DEPTH = 60


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, most_repeats: float) -> DataFrame:
    """(source, source_size, target): ``share`` of all words, split by weight.

    ``sizes`` has one row for each source.  Sources in order of their names' code
    points, null last, get ``weights`` in turn.  No target exceeds
    ``most_repeats`` times its source; what is left over goes to the others by
    weight.
    """
    everywhere = Window.partitionBy(F.lit(0))  # sources are few, each a row of sums
    place = F.row_number().over(everywhere.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most_repeats))
    # Sources reach their limits in the order of limit / weight.  With all before one
    # at their limits, the rest share what is left; the first for which that share is
    # within its limit ends the search, and its rate holds for all after it.
    by_rate = everywhere.orderBy(F.col("limit") / F.col("weight"), "place")
    before, after = by_rate.rowsBetween(Window.unboundedPreceding, -1), by_rate.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(everywhere) * F.lit(float(share))
    rate = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rated = (sizes.withColumn("place", place).withColumn("weight", weight).withColumn("limit", limit)
             .withColumn("rate", rate))
    fits = F.first(F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate")), ignorenulls=True).over(
        by_rate.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rated.withColumn("fits", fits).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("fits") * F.col("weight"), F.col("limit"))).alias("target"))


def thresholds(records: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold): documents with a smaller hash come nearest to the budget.

    ``records`` has (source, size, hash) and ``budgets`` (source, budget); a budget
    is at most its source's size.  Documents with equal hashes, such as repeated
    rows, are taken or left together.
    """
    open_ = budgets.select("source", F.col("budget").cast("double").alias("budget"), F.lit(0).cast("long").alias("low"))
    closed = None
    for level in range(BITS, DEPTH + 1, BITS):
        width = 1 << (DEPTH - level)
        inside = records.join(F.broadcast(open_), records["source"].eqNullSafe(open_["source"])).where(
            (F.col("hash") >= F.col("low")) & (F.col("hash") < F.col("low") + (width << BITS))).drop(open_["source"])
        buckets = inside.groupBy("source", "low", "budget", ((F.col("hash") - F.col("low")) / width).cast("long").alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("hash").alias("first"), F.max("hash").alias("last"))
        running = Window.partitionBy("source").orderBy("bucket")
        filled = buckets.withColumn("reached", F.sum("size").over(running)).withColumn(
            "end", F.col("low") + (F.col("bucket") + 1) * width)
        # The first bucket that reaches the budget; all before it are taken whole.
        edge = filled.where("reached >= budget").groupBy("source").agg(F.min_by(
            F.struct("low", "budget", "bucket", "size", "reached", "first", "last", "end"), "bucket").alias("edge")).select("source", "edge.*")
        edge = written(edge.withColumn("left", F.col("budget") - (F.col("reached") - F.col("size"))), "mixing_edges")
        # A bucket with a single hash can't be split: take it if that comes nearer.
        single = (F.col("first") == F.col("last")) | (F.col("left") <= 0) | (F.col("left") >= F.col("size"))
        done = edge.where(single).select("source", F.when(F.col("left") * 2 > F.col("size"), F.col("end")).otherwise(
            F.col("end") - width).alias("threshold"))
        closed = done if closed is None else closed.unionByName(done)
        open_ = edge.where(~single).select("source", F.col("left").alias("budget"), (F.col("end") - width).alias("low"))
        if open_.isEmpty():
            break
    return closed


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - DEPTH)


def _plan(records: DataFrame, weights: list[int], share: float, most_repeats: int) -> DataFrame:
    """(of, source_size, target, rounds, threshold) for each source.

    All its documents are taken ``rounds`` times, those below the threshold once more.
    """
    sizes = records.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(sizes, weights, share, most_repeats), "mixing_targets").withColumn(
        "rounds", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    budgets = targets.select("source", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("budget")).where("budget > 0")
    limits = thresholds(records, budgets)
    return written(targets.alias("t").join(limits.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left").select(
        F.col("t.source").alias("of"), "source_size", "target", "rounds", F.coalesce("threshold", F.lit(0)).alias("threshold")), "mixing_plan")


def _with_times(records: DataFrame, plan: DataFrame) -> DataFrame:
    """Append the plan's columns and ``times``, how often the mix has a document."""
    return (records.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")))  # a row for each source
            .withColumn("times", F.col("rounds") + (F.col("hash") < F.col("threshold")).cast("long")))


def _records(docs: DataFrame) -> DataFrame:
    return written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _hash().alias("hash")), "mixing_records")


def mix(docs: DataFrame, weights: list[int], share: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """One row for each document: doc_id, source, size, source_size, target, taken.

    ``size`` counts the words of the whole text, ``taken`` those that the mix takes:
    a multiple of the size, so 0 if the document is left out.  A source with a
    target above its size is taken whole as often as it fits, and the rest by hash.
    Null sources form one source.  Documents equal in id and text share a hash.
    """
    records = _records(docs)
    return _with_times(records, _plan(records, weights, share, most_repeats)).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: list[int], share: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """The documents themselves, each as often as ``mix`` takes it."""
    plan = _plan(_records(docs), weights, share, most_repeats)
    timed = _with_times(docs.withColumn("hash", _hash()), plan)
    return timed.where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select(*docs.columns)
