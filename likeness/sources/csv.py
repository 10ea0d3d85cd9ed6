"""Headed CSV export and import that round-trips every value.

Fields holding a comma, a double quote, a line break or leading/trailing
white space are quoted with inner quotes doubled; a null is an empty
unquoted field and an empty string a quoted empty field.  Reading uses an
explicit schema (never inferred types) and the multi-line parser, which
cannot split one file across tasks: convert an export to Parquet once and
read that afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Texts that spreadsheets and data frame libraries write for a missing value.
MISSING_SPELLINGS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def _field(name: str) -> Column:
    text = F.col(name).cast("string")
    special = text.rlike(r'[,"\r\n]') | text.rlike(r"(?U)^\s|\s\z") | (text == "")
    return F.when(text.isNull(), "").when(special, _quoted(text)).otherwise(text)


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``df`` as headed, quoted CSV files under ``path``.

    Spark's own CSV writer leaves fields with outer white space unquoted, so the
    lines are built here.
    """
    out = df.repartition(files) if files else df
    header = ",".join(out.columns) + "\n"
    # The low 33 bits count the rows of a partition, which becomes one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    line = F.concat_ws(",", *[_field(n) for n in out.columns])
    out.select(F.concat(F.when(first, F.lit(header)).otherwise(""), line).alias("value")).write.mode(
        "errorifexists").option("maxRecordsPerFile", 0).text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, na_values: tuple[str, ...] = ()) -> DataFrame:
    """Read headed CSV written as above, with ``schema``, losing nothing.

    A field whose whole text is one of ``na_values``, quoted or not, is null in every column.
    """
    if na_values:
        # Numbers are read as text first: a spelling of null is no number.
        texts = read_csv(spark, path, T.StructType([T.StructField(f.name, T.StringType()) for f in schema]))
        return texts.select(*[F.when(~F.col(f.name).isin(*na_values), F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema])
    return (
        spark.read.options(header="true", sep=",", quote='"', escape='"', encoding="UTF-8")
        # A quoted field equal to nullValue would become null as well, so this is
        # a random text; unquoted empty fields are null anyway.
        .option("nullValue", uuid.uuid4().hex)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(schema)
        .csv(path)
    )
