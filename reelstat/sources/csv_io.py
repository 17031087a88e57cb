"""Headerless CSV reading and writing.

Three readers cover the ways catalogue and rating files arrive:

* ``read_csv(..., quoted=True)``: RFC 4180 quoting, a doubled quote inside a
  quoted field is one quote, quoted fields may span lines.
* ``read_csv(..., quoted=False)``: every comma splits, quotes are data.
* ``read_csv_inferred``: types inferred from the data, columns ``_c0, _c1...``.

``write_csv`` writes text that ``read_csv`` reads back unchanged: null and
empty text stay distinct and surrounding spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options shared by the writer and the reader so that a round trip is exact.
# On disk a null is an empty field and empty text is a quoted empty field "".
_QUOTED = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # Fixed, or the first line break of a file would decide, even one within a quoted field.
    "lineSep": "\n",
}
# The reader turns a quoted empty field into this marker, which is then mapped
# back to empty text; Spark would otherwise read it as null.
_EMPTY_MARK = "\u0000"


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The quoted CSV records under ``path``, one text (``value``) each, line breaks in fields included.

    A line break ends a record where an even number of quotes stands before it
    in the file.  Every task counts the quotes of its own part of a file, and
    the counts are then added up over the parts, so a large file is read by many
    tasks.  Only the lines of records that hold line breaks are gathered.
    """
    lines = spark.read.options(lineSep="\n", recursiveFileLookup="true").text(path)
    odd = F.length(F.regexp_replace("value", '[^"]', "")) % 2
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part")]
    lines = lines.select("value", *place, F.monotonically_increasing_id().alias("row"), odd.alias("odd"))
    before = lambda *keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(F.sum("odd").alias("n")).select("file", "part", F.sum("n").over(before("file", order="part")).alias("earlier"))
    turns = F.coalesce(F.sum("odd").over(before("file", "part", order="row")), F.lit(0))
    lines = lines.withColumn("turns", turns).join(parts, ["file", "part"]).withColumn("turns", F.col("turns") + F.coalesce("earlier", F.lit(0)))
    whole = (F.col("turns") % 2 == 0) & (F.col("odd") == 0)
    pieces = F.sort_array(F.collect_list(F.struct("part", "row", "value")))["value"]
    joined = lines.where(~whole).groupBy("file", F.floor(F.col("turns") / 2)).agg(F.array_join(pieces, "\n").alias("value"))
    return lines.where(whole).select("value").unionAll(joined.select("value"))


def _parse(reader: DataFrameReader, records: DataFrame) -> DataFrame:
    """Parse one CSV record for each text; Python's reader takes paths only, the one below it takes datasets too."""
    texts = getattr(records._jdf, "as")(records.sparkSession._jvm.org.apache.spark.sql.Encoders.STRING())
    return reader._df(reader._jreader.csv(texts))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    quoted: bool = True,
    multiline: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read headerless CSV with a fixed schema.

    ``multiline`` lets quoted fields hold line breaks; the file is then cut into
    records first (``csv_records``).
    """
    reader = spark.read.schema(schema).option("mode", mode)
    if not quoted:
        return reader.options(header="false", quote="", escape="", nullValue="").csv(path)
    reader = reader.options(**_QUOTED).option("emptyValue", _EMPTY_MARK)
    df = _parse(reader, csv_records(spark, path)) if multiline else reader.csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read headerless CSV inferring column types; columns are named ``_c0..``
    by position.  Quoted fields may span lines; all files under ``path`` are
    read, without turning folder names into columns.

    Inference is one extra pass over the sample; use ``read_csv`` with a schema
    for production tables.
    """
    reader = spark.read.options(header="false", inferSchema="true", quote='"', escape='"', lineSep="\n", samplingRatio=sampling_ratio)
    return _parse(reader, csv_records(spark, path))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headerless CSV that ``read_csv(quoted=True)`` restores."""
    df.write.mode(mode).options(**_QUOTED).option("emptyValue", '""').csv(path)


def csv_to_parquet(
    spark: SparkSession,
    src: str,
    dst: str,
    schema: T.StructType,
    quoted: bool = False,
    mode: str = "errorifexists",
) -> DataFrame:
    """Apply ``schema`` to CSV at ``src`` and write Parquet to ``dst``.

    The default mode refuses to overwrite an existing target.
    """
    read_csv(spark, src, schema, quoted=quoted, multiline=False).write.mode(mode).parquet(dst)
    return spark.read.schema(schema).parquet(dst)
