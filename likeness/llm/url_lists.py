"""Judge captures by the domain lists that held at the time of the fetch.

Dated entries become validity intervals.  Each capture meets the entry of its
host, or of the nearest parent domain, that was active when it was fetched, so a
later change of a list never rewrites earlier verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Actions that an entry may take; ``lift`` ends the entry before it.
ACTIONS = ("block", "allow", "lift")


def host(url: Column) -> Column:
    """The lower-case host of a URL without user, port or final dot; null if it has none."""
    found = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(found, F.lit(".")), F.lit(""))


def parent_domains(name: Column) -> Column:
    """The host and its parents, nearest first: a.b.org, b.org, org."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity(entries: DataFrame) -> DataFrame:
    """(domain, action, valid_from, valid_to): each entry holds until the next of its domain.

    ``entries`` has (domain, action, dated); a date counts from its midnight.  If a
    domain has several entries of the same time, block wins over allow, and allow
    over lift.  Entries with a null are left out.  ``valid_to`` is exclusive, and
    null for the latest entry.
    """
    rank = F.array_position(F.array(*map(F.lit, ACTIONS)), F.col("action"))
    changes = entries.where("domain IS NOT NULL AND dated IS NOT NULL").where(F.col("action").isin(*ACTIONS)).groupBy(
        F.lower("domain").alias("domain"), F.col("dated").cast("timestamp").alias("valid_from")).agg(F.min_by("action", rank).alias("action"))
    following = F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from"))
    return changes.withColumn("valid_to", following).where("action <> 'lift'").select("domain", "action", "valid_from", "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Append host, listed_domain, action and allowed to captures with (url, fetched).

    Hosts are judged once for each time at which they were fetched, so captures
    that share both cost no more than one.  Captures without a host, a
    fetch time or an active entry are allowed, with null details.
    """
    dated = captures.drop("host", "moment", "listed_domain", "action", "allowed").withColumns(
        {"host": host(F.col("url")), "moment": F.col("fetched").cast("timestamp")})
    times = dated.where("host IS NOT NULL AND moment IS NOT NULL").select("host", "moment").distinct()
    names = times.select("host", "moment", F.posexplode(parent_domains(F.col("host"))).alias("distance", "domain"))
    active = names.join(validity(entries), "domain").where("moment >= valid_from AND (valid_to IS NULL OR moment < valid_to)")
    judged = active.groupBy("host", "moment").agg(F.min_by(F.struct("domain", "action"), "distance").alias("entry"))
    return (dated.join(judged, ["host", "moment"], "left")
            .select(*[c for c in dated.columns if c != "moment"], F.col("entry.domain").alias("listed_domain"), F.col("entry.action").alias("action"))
            .withColumn("allowed", ~F.col("action").eqNullSafe("block")))
