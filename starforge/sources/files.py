"""File sources and sinks: the positional extract CSV, the landing area and publication."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql import types as T

from starforge.schemas import EXTRACT_FIELDS, MONEY, MONEY_COLUMNS, struct_of

# Options of the extract CSV: header line, quoted fields spanning lines, doubled quotes.
EXTRACT_CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
    "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

#: A record: anything up to a line end outside quotes. A quoted part may hold line ends; two in a row are a doubled quote.
RECORD = r'(?:[^"\r\n]++|"[^"]*+"?)++'

# Landed extracts carry money as decimal text, so it is parsed exactly.
LANDED_EXTRACT_SCHEMA = struct_of([(n, MONEY if n in MONEY_COLUMNS else t) for n, t in EXTRACT_FIELDS])


def parsed_record(schema: T.StructType) -> Column:
    """The typed fields of the text in column ``record``."""
    options = {k: v for k, v in EXTRACT_CSV_OPTIONS.items() if k not in ("header", "multiLine")}
    return F.from_csv("record", schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), options)


def read_extract_csv(spark: SparkSession, paths: list[str] | str, schema: T.StructType = LANDED_EXTRACT_SCHEMA,
                     enforce_schema: bool = True, listing: dict[str, str] | None = None,
                     multi_line: bool = True) -> DataFrame:
    """Typed read of extract CSVs: fields bind by position, bad fields become NULL.

    Missing trailing fields are NULL and surplus fields dropped. With
    ``enforce_schema=False`` a header that does not name the schema's columns fails; the lines of a file must then end alike.
    With ``multi_line`` each file is read by one task (``records.csv_records`` spreads it over many);
    files without line breaks in fields don't need it.
    """
    reader = spark.read.schema(schema).options(**EXTRACT_CSV_OPTIONS).options(**(listing or {})).option("multiLine", multi_line)
    if not enforce_schema:
        reader = reader.option("enforceSchema", "false")
    elif multi_line:
        # The CSV reader takes the first line end of a file for all of its line ends, so records are told apart before it reads them.
        files = spark.read.options(**(listing or {})).text(paths, wholetext=True)
        text = F.regexp_replace(F.replace("value", F.lit("\r\n"), F.lit("\n")), "^\uFEFF", "")
        return files.select(F.posexplode(F.regexp_extract_all(text, F.lit(RECORD), F.lit(0))).alias("number", "record")) \
            .filter("number > 0").select(parsed_record(schema).alias("r")).select("r.*")
    return reader.csv(paths)


def relative_path(path: Column, root: str) -> Column:
    """A path as Spark reports it, decoded and relative to ``root``."""
    # Spark reports paths URL-encoded, but leaves + as it is.
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^(file:)?/*" + _regex_escape(root.strip("/") + "/"), "")


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def is_data_object(path: Column, size: Column) -> Column:
    """Non-empty objects whose file name starts with neither ``_`` nor ``.``."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return (size > 0) & ~name.startswith("_") & ~name.startswith(".")


def landing_manifest(listing: DataFrame) -> DataFrame:
    """Data objects of a landing listing (path, modified_at, content) with their byte sizes."""
    size = F.octet_length("content").cast("bigint")
    return (listing.filter(is_data_object(F.col("path"), size))
            .select("path", size.alias("size_bytes"), "modified_at"))


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object under ``root`` (all pages, all subfolders): path, size_bytes, modified_at.

    The binary-file source lists in parallel and never reads content that is not selected.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")))
    return files.filter(is_data_object(F.col("path"), F.col("size_bytes")))


def _rename(files, source, target) -> None:
    if not files.rename(source, target):
        raise OSError(f"can't rename {source.toString()} to {target.toString()}")


def publish_dataset(spark: SparkSession, source: str, target: str) -> tuple[DataFrame, int]:
    """Publish the Parquet files under ``source`` (any subfolder) at ``target``; returns its rows and their number."""
    data = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(source)
    return publish_rows(data, target)


def publish_rows(data: DataFrame, target: str) -> tuple[DataFrame, int]:
    """Publish ``data`` as the Parquet dataset at ``target``; returns its rows and their number.

    The dataset is written beside the target and takes its place by renaming. The
    previous publication stays under a name that begins with an underscore, and comes
    back if the new one can't take its place.
    """
    spark = data.sparkSession
    folder, _, name = target.rstrip("/").rpartition("/")
    run = uuid.uuid4().hex
    new, old = f"{folder}/_{name}-new-{run}", f"{folder}/_{name}-replaced-{run}"
    seen = Observation(f"published_{run[:8]}")
    data.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(new)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(target).getFileSystem(spark._jsc.hadoopConfiguration())
    replaced = files.exists(path(target))
    if replaced:
        _rename(files, path(target), path(old))
    try:
        _rename(files, path(new), path(target))
    except Exception:
        if replaced:
            _rename(files, path(old), path(target))
        raise
    return spark.read.parquet(target), int(seen.get["rows"])


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data objects of the landing area with their sizes."""
    return landing_manifest(spark.read.parquet(f"{data_dir}/landing_files.parquet"))


LANDING_FILE_MANIFEST_SQL = """
SELECT path, CAST(octet_length(encode(content)) AS BIGINT) AS size_bytes, modified_at FROM landing_files
WHERE octet_length(encode(content)) > 0 AND NOT regexp_extract(path, '([^/]*)$', 1) LIKE '\\_%' ESCAPE '\\'
  AND NOT regexp_extract(path, '([^/]*)$', 1) LIKE '.%'"""
