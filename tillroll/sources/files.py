"""CSV and Parquet files: reading landed CSV files and writing results.

Landed CSV files carry the eight retail columns under a header.  Spark binds
CSV columns by position, so every reader here checks the header against the
expected names instead of silently misreading reordered columns.  A landing
folder may be laid out by object key (``file_key=<key>/`` directories, the
way Spark writes a folder partitioned by key) or hold the files under their
keys directly, in subfolders or with the slashes percent-encoded; either way
each line gets the key of the file it came from.  Directories for single keys
are slow to list: prefer files side by side where there are many.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import CSV_COLUMNS, FILE_COLUMNS, RETAIL_CSV_SCHEMA

# Options for reading and writing CSV text faithfully: doubled quotes and line
# breaks inside quoted fields, and leading or trailing spaces kept as data.
# Reading line breaks means that one task reads a whole file. A quoted empty
# text stays empty and only a missing one is null: the null marker is a control
# character that landed text does not consist of.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\x01",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# What is percent-encoded in the name of a file that is named by its key.
ESCAPED = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""

TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])


def _keyed_schema(schema: T.StructType, keyed: bool) -> T.StructType:
    if keyed and "file_key" not in schema.fieldNames():
        return T.StructType([*schema.fields, T.StructField("file_key", T.StringType())])
    return schema


def whole_number(text: Column) -> Column:
    """An integer's text without the ``.0`` that spreadsheets append; other text is unchanged."""
    return F.when(F.contains(text, F.lit(".")), F.regexp_replace(text, r"\.0+$", "")).otherwise(text)


def encoded_name(key: str) -> str:
    """The name of a file that is named by its whole key: the key percent-encoded if it has a slash."""
    return re.sub(ESCAPED, lambda m: f"%{ord(m[0]):02X}", key) if "/" in key else key


def decoded(text: Column) -> Column:
    """Percent-encoded text as plain text; a plus stands for itself."""
    return F.when(F.contains(text, F.lit("%")), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))).otherwise(text)


def decoded_file_path() -> Column:
    """The scanned file's path as plain text (Spark gives it percent-encoded)."""
    return decoded(F.col("_metadata.file_path"))


def path_below(path: Column, root: str) -> Column:
    """The part of a plain path below the folder ``root``; null for other paths."""
    folder = re.sub(r"^file:/+", "/", root.rstrip("/") + "/")
    # A local folder may be written in three ways. Comparing beginnings is far cheaper for each line than a pattern.
    spellings = [f"file://{folder}", f"file:{folder}", folder] if folder.startswith("/") else [folder]
    return F.coalesce(*(F.when(F.startswith(path, F.lit(x)), F.substring(path, len(x) + 1, 1 << 30)) for x in spellings))


def key_below(path: Column, root: str) -> Column:
    """The key of a file that lies under its key: its plain path below ``root``.

    No file name holds a slash, so a name with an encoded one is the whole key percent-encoded.
    """
    below = path_below(path, root)
    return F.when(F.contains(below, F.lit("%2F")), decoded(below)).otherwise(below)


def landed_key(path: Column | str, root: str) -> Column:
    """The key of a file whose percent-encoded path is given, in a folder laid out by key or not."""
    plain = decoded(F.col(path) if isinstance(path, str) else path)
    key = F.regexp_extract(plain, r"/file_key=([^/]*)/[^/]*$", 1)
    return F.when(key != "", decoded(key)).otherwise(key_below(plain, root))


def with_file_key(df: DataFrame, root: str) -> DataFrame:
    """Adds ``file_key`` to scanned lines: the key partition value if the folder
    is laid out by key, else the key that the file lies under."""
    if "file_key" in df.columns:
        return df
    # Nearly all names need no more decoding than this, which takes a tenth of the time for each line.
    df = df.withColumns({"_file": F.col("_metadata.file_path"), "_path": F.replace("_metadata.file_path", F.lit("%252F"), F.lit("/"))})
    key = F.when(F.contains("_path", F.lit("%")), key_below(decoded(F.col("_file")), root)).otherwise(path_below(F.col("_path"), root))
    return df.withColumn("file_key", key).drop("_file", "_path")


def with_bucket_and_key(df: DataFrame, store: str) -> DataFrame:
    """Adds ``file_bucket`` and ``file_key`` of scanned files that lie under their keys in ``store/<bucket>``."""
    df = with_file_key(df, store).withColumn("file_bucket", F.substring_index("file_key", "/", 1))
    return df.withColumn("file_key", F.expr("substring(file_key, length(file_bucket) + 2)"))


def scan_csv_file(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads one CSV file with a header; without a schema the types are inferred."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).option("enforceSchema", "false").csv(path)


def scan_csv_folder(
    spark: SparkSession, root: str, schema: T.StructType = RETAIL_CSV_SCHEMA, keyed: bool | None = None
) -> DataFrame:
    """Reads every CSV file under ``root`` as one table with the file's key.

    ``enforceSchema=false`` makes a header that differs from the schema an
    error.  ``keyed`` says whether the folder is laid out by key; by default
    this is detected from the folder's first level.
    """
    if keyed is None:
        keyed = is_keyed_layout(spark, root)
    reader = spark.read.options(**CSV_READ_OPTIONS).option("enforceSchema", "false").option("recursiveFileLookup", str(not keyed).lower())
    return with_file_key(reader.schema(_keyed_schema(schema, keyed)).csv(root), root)


def scan_paths(spark: SparkSession, paths: Sequence[str], schema: T.StructType = RETAIL_CSV_SCHEMA) -> DataFrame:
    """Reads a list of CSV files and no others, without the catalog.

    Characters that are wildcards elsewhere stand for themselves.
    """
    literal = [re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in paths]
    reader = spark.read.options(**CSV_READ_OPTIONS).option("enforceSchema", "false")
    return reader.schema(schema).csv(literal)


def _hadoop_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def find_object(spark: SparkSession, store: str, bucket: str, key: str) -> str | None:
    """The path of an object's file in ``store/<bucket>``: named by the percent-encoded key, or at the key itself; None if there is none."""
    paths = dict.fromkeys(f"{store}/{bucket}/{name}" for name in (encoded_name(key), key))
    return next((p for p in paths if path_exists(spark, p)), None)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small marker file (such as the latest published batch id), replacing it.

    The text is written beside the old file and then renamed over it, so a
    reader finds either text whole, also after a crash.
    """
    fs, hpath = _hadoop_path(spark, path)
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    fresh = hpath.suffix(f".{uuid.uuid4().hex}")
    out = fs.create(fresh, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = sc._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration()).rename(
        fs.makeQualified(fresh), fs.makeQualified(hpath), options
    )


def delete_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller wrote itself."""
    fs, hpath = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Reads a small marker file, or None when it does not exist."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_keyed_layout(spark: SparkSession, root: str) -> bool:
    """True when the folder's first level holds ``file_key=`` directories."""
    fs, hpath = _hadoop_path(spark, root)
    return fs.exists(hpath) and any(s.isDirectory() for s in fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "file_key=*")))


def write_parquet(df: DataFrame, path: str, mode: str = "append", partition_by: Sequence[str] = ()) -> None:
    """Writes Parquet; by default each run adds files next to earlier runs."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_by_file(lines: DataFrame, path: str) -> DataFrame:
    """Stores lines in one folder per landed file and reads them back; a query for some files opens no others."""
    lines.hint("rebalance", *FILE_COLUMNS).write.mode("overwrite").partitionBy(*FILE_COLUMNS).parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path)


def write_csv(
    df: DataFrame, root: str, name: str, single_file: bool = False, partition_by: Sequence[str] = ()
) -> str:
    """Writes a named result as CSV with a header under ``root/name`` and returns the path.

    ``single_file`` funnels the result through one task and is meant for
    small results only.
    """
    path = f"{root.rstrip('/')}/{name}"
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path

