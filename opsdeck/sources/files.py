"""File sources: JSON-array files and plain-text database dumps.

Both keep the work distributed: JSON arrays are parsed per file by the JSON
reader in multi-line mode, and dump files are read as text lines whose
position in their file decides which COPY block they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsdeck.operators.series import running_max_in_order

def read_json_array(spark: SparkSession, path: str, schema: StructType | str,
                    options: dict | None = None) -> DataFrame:
    """Records of files that each hold one JSON array of objects, typed by
    ``schema``, from every file below ``path``.  The reader expands each
    top-level array into rows; a file is parsed by one task, so files should
    be sized like any other input split."""
    return spark.read.schema(schema).options(**(options or {})) \
        .option("multiLine", "true").option("mode", "PERMISSIVE") \
        .option("recursiveFileLookup", "true").json(path)


def read_logs(spark: SparkSession, path: str, fmt: str = "text", streaming: bool = False,
              labels: dict | None = None, schema: StructType | str | None = None) -> DataFrame:
    """Log files as rows, with the file each line came from and constant
    labels (job, node, ...) attached.  ``fmt`` is ``text`` (one line per row,
    column ``line``) or ``json`` (JSON lines, typed by ``schema``); with
    ``streaming`` new files are picked up as they land."""
    reader = spark.readStream if streaming else spark.read
    if fmt == "json":
        reader = reader.schema(schema) if schema is not None else reader
        df = reader.json(path)
    elif fmt == "text":
        df = reader.text(path).withColumnRenamed("value", "line")
    else:
        raise ValueError("fmt must be text or json")
    df = df.withColumn("file_name", F.col("_metadata.file_path"))
    for name, value in (labels or {}).items():
        df = df.withColumn(name, F.lit(value))
    return df


COPY_HEADER = r"^COPY\s+(\S+)\s+\(([^)]*)\)\s+FROM\s+stdin;\s*$"
COPY_END = r"^\\\.$"


def _ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with a key that orders them within their file: the split's
    byte offset, then the row's position inside the task that read it."""
    return spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"))


def dump_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of every COPY block of the plain dumps under ``path``, with
    the block's table name and column list.

    The last header or terminator up to each line says whether the line is inside a
    block.  It is found per split of a file, with a carry from earlier splits, so neither
    long files nor many blocks gather in one task."""
    header = F.col("line").rlike(COPY_HEADER)
    columns = F.split(F.regexp_replace(F.regexp_extract("line", COPY_HEADER, 2), r'[\s"]+', ""), ",")
    marker = F.when(header | F.col("line").rlike(COPY_END), F.struct(
        "_block", "_row", F.when(header, F.regexp_extract("line", COPY_HEADER, 1)).alias("table"),
        columns.alias("columns")))
    lines = running_max_in_order(_ordered_lines(spark, path), "file", ["_block", "_row"], marker,
                                 F.col("_block"), "_marker")
    return lines.where(F.col("_marker.table").isNotNull() & (F.col("_row") != F.col("_marker._row"))) \
        .select("_marker.table", "_marker.columns", "line")


def _unescape(c):
    """COPY text escapes.  The text is cut at escaped backslashes first, so a backslash
    before a plain letter is never taken for the start of another escape."""
    def letters(part):
        for letter, sign in zip("bfnrtv", "\b\f\n\r\t\v"):
            part = F.replace(part, F.lit("\\" + letter), F.lit(sign))
        return part
    return F.array_join(F.transform(F.split(c, r"\\\\", -1), letters), "\\")


def read_dump(spark: SparkSession, path: str, table: str,
              schema: StructType | str) -> DataFrame:
    """Typed rows of one table's COPY blocks: tab-separated fields, ``\\N``
    for null, values cast to ``schema`` (a field that does not cast is
    null).  Fields are found by the header's column list; a column it lacks is null."""
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    rows = dump_blocks(spark, path).where(F.col("table").isin(table, f"public.{table}"))
    fields = F.split("line", "\t")
    cols = []
    for field in schema.fields:
        raw = F.get(fields, (F.array_position("columns", field.name) - 1).cast("int"))
        value = F.when(raw == F.lit("\\N"), F.lit(None)).otherwise(_unescape(raw))
        cols.append(value.try_cast(field.dataType).alias(field.name))
    return rows.select(*cols)
