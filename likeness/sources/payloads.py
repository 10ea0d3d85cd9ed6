"""Landed web-API responses: decoding, quarantine and current tables.

A body is parsed once into a VARIANT and each field is then read with its
declared type (``SEARCH_HIT`` and ``DETAIL_FIELDS``).  Reading field by field
keeps every good field of a partly odd body, where parsing straight into a
struct would null the whole record on one badly typed number.

Current tables keep the latest response per key.  Merging is a pure
reduction ("greatest fetched_at, then greatest body") and is therefore
order-free and idempotent; each merge writes a new version folder, so no
earlier version is ever overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from likeness.functions.json_lists import _string_field, json_value

SEARCH_HIT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("backdrop_path", T.StringType()),
        T.StructField("release_date", T.StringType()),
    ]
)

DETAIL_FIELDS = T.StructType(
    [
        T.StructField("budget", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("runtime", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("release_date", T.StringType()),
    ]
)

VIDEO = T.StructType([T.StructField(n, T.StringType()) for n in ("type", "site", "key")])
CAST_MEMBER = T.StructType([T.StructField(n, T.StringType()) for n in ("name", "character", "profile_path")])
CREW_MEMBER = T.StructType([T.StructField(n, T.StringType()) for n in ("name", "job")])

_OBJECT_START = r"^\s*\{"


def parse_body(body: Column) -> Column:
    """The body as a VARIANT; NULL for a null body or text that is not JSON."""
    return json_value(body, single_quotes=False)


def is_object(body: Column, parsed: Column) -> Column:
    return parsed.isNotNull() & body.rlike(_OBJECT_START)


def _get(parsed: Column, path: str, dtype: T.DataType) -> Column:
    return F.try_variant_get(parsed, path, dtype.simpleString())


def _objects(parsed: Column, path: str) -> Column:
    """Elements of an array field that are objects; [] when absent."""
    arr = F.coalesce(_get(parsed, path, T.ArrayType(T.VariantType())), F.array().cast("array<variant>"))
    return F.filter(arr, lambda e: F.schema_of_variant(e).startswith("OBJECT"))


def _record(element: Column, schema: T.StructType) -> Column:
    return F.struct(*[_get(element, f"$.{f.name}", f.dataType).alias(f.name) for f in schema.fields])


def search_status(body: Column, parsed: Column) -> Column:
    has_results = _get(parsed, "$.results", T.ArrayType(T.VariantType())).isNotNull()
    return (
        F.when(body.isNull(), F.lit("missing"))
        .when(parsed.isNull(), F.lit("malformed"))
        .when(is_object(body, parsed) & has_results, F.lit("ok"))
        .otherwise(F.lit("error"))
    )


def search_results(parsed: Column) -> Column:
    """The results array as typed hits, non-object elements dropped."""
    return F.transform(_objects(parsed, "$.results"), lambda e: _record(e, SEARCH_HIT))


def decode_search(df: DataFrame) -> DataFrame:
    """title, fetched_at, status and typed results ([] unless status is ok)."""
    p = df.withColumn("_v", parse_body(F.col("body")))
    status = search_status(F.col("body"), F.col("_v"))
    empty = F.array().cast(T.ArrayType(SEARCH_HIT))
    return p.select(
        "title",
        "fetched_at",
        status.alias("status"),
        F.when(status == "ok", search_results(F.col("_v"))).otherwise(empty).alias("results"),
        "body",
    )


def detail_status(body: Column, parsed: Column) -> Column:
    has_error = _get(parsed, "$.status_code", T.VariantType()).isNotNull()
    return (
        F.when(body.isNull(), F.lit("missing"))
        .when(parsed.isNull(), F.lit("malformed"))
        .when(~is_object(body, parsed) | has_error, F.lit("error"))
        .otherwise(F.lit("ok"))
    )


def detail_fields(parsed: Column, ok: Column) -> dict[str, Column]:
    """Typed detail fields by name, null (lists empty) unless ``ok``."""
    fields = {f.name: F.when(ok, _get(parsed, f"$.{f.name}", f.dataType)) for f in DETAIL_FIELDS.fields}
    genres = F.filter(
        F.transform(_objects(parsed, "$.genres"), lambda e: _string_field(e, "name")), lambda n: n.isNotNull()
    )
    lists = {
        "genres": (genres, T.ArrayType(T.StringType())),
        "videos": (F.transform(_objects(parsed, "$.videos.results"), lambda e: _record(e, VIDEO)), T.ArrayType(VIDEO)),
        "cast": (F.transform(_objects(parsed, "$.credits.cast"), lambda e: _record(e, CAST_MEMBER)), T.ArrayType(CAST_MEMBER)),
        "crew": (F.transform(_objects(parsed, "$.credits.crew"), lambda e: _record(e, CREW_MEMBER)), T.ArrayType(CREW_MEMBER)),
    }
    for name, (c, t) in lists.items():
        fields[name] = F.when(ok, c).otherwise(F.array().cast(t))
    return fields


def decode_details(df: DataFrame) -> DataFrame:
    """id, fetched_at, status, typed fields and lists of a detail body."""
    p = df.withColumn("_v", parse_body(F.col("body")))
    status = detail_status(F.col("body"), F.col("_v"))
    fields = detail_fields(F.col("_v"), status == "ok")
    return p.select("id", "fetched_at", status.alias("status"), *[c.alias(n) for n, c in fields.items()], "body")


def split_quarantine(decoded: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Write malformed rows to ``path`` and return all decoded rows."""
    decoded.where(F.col("status") == "malformed").select(*columns).write.mode("errorifexists").parquet(path)
    return decoded


# ------------------------------------------------------------ current tables


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """The row with the greatest fetched_at per key; ties on fetched_at go to
    the greatest body in code-point order, a null body lowest.

    A plain max over a struct: partial maxima are combined before the
    shuffle, so a key fetched very many times costs one row per task.
    """
    best = F.max(F.struct("fetched_at", F.col("body").isNotNull().alias("_has"), "body"))
    return df.groupBy(key).agg(best.alias("_b")).select(key, "_b.fetched_at", "_b.body")


class CurrentTable:
    """A versioned "latest response per key" table under ``root``.

    ``merge`` writes version n + 1 as the reduction of version n and the
    batch; versions are never rewritten, so a failed merge leaves the
    previous version intact and a replayed batch changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: T.StructType):
        self.spark, self.root, self.key, self.schema = spark, root.rstrip("/"), key, schema

    def _versions_found(self) -> tuple[list[str], int]:
        """Folders of finished versions, and the highest number of any version."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return [], 0
        folders = sorted((s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("v")),
                         key=lambda p: p.getName())
        finished = [f"{self.root}/{p.getName()}" for p in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
        return finished, int(folders[-1].getName()[1:]) if folders else 0

    def current(self) -> DataFrame:
        versions, _ = self._versions_found()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(versions[-1])

    def merge(self, batch: DataFrame) -> DataFrame:
        versions, highest = self._versions_found()
        nxt = f"{self.root}/v{highest + 1:08d}"  # a failed merge keeps its number
        rows = batch.select(*self.schema.fieldNames())
        if versions:
            rows = self.current().unionByName(rows)
        latest_per_key(rows, self.key).write.mode("errorifexists").parquet(nxt)
        return self.current()
