"""Landing-area ingestion: parse the sales extracts among landed objects, and quarantine records that don't fit.

Objects are rows (path, modified_at, content), as a listing, a binary-file scan or a
stream of new objects gives them. Parsing is a chain of column expressions, so it
runs alike on a table and on a stream, and objects are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from starforge.operators.audit import AuditLog
from starforge.schemas import EXTRACT_COLUMNS, struct_of
from starforge.session import new_run_folder
from starforge.sources.files import LANDED_EXTRACT_SCHEMA, RECORD, parsed_record, relative_path
from starforge.sources.records import csv_records

# Sales extracts are the *.csv objects at any depth under landing/sales/ of the landing root.
SALES_EXTRACT_FOLDER = "landing/sales"
EXTRACT_LISTING_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
QUOTED = r'"[^"]*+"?'


def extract_folder(root: str) -> str:
    return f"{root.rstrip('/')}/{SALES_EXTRACT_FOLDER}"


def read_landed_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every sales extract file under ``root``, with the object path as source_file.

    Only ``*.csv`` objects under the sales folder are read, at any depth;
    temporary (``.tmp``) objects, ``_``-prefixed markers and other folders are
    not, and empty files give no rows. A large file is read by several tasks.
    """
    records = csv_records(spark, extract_folder(root), EXTRACT_LISTING_OPTIONS)
    return records.select(parsed_record(LANDED_EXTRACT_SCHEMA).alias("r"), relative_path(F.col("path"), root).alias("source_file")) \
        .select("r.*", "source_file")


def sales_extracts(objects: DataFrame) -> DataFrame:
    """The sales extracts among ``objects``, empty ones included."""
    path = F.col("path")
    return objects.filter(path.startswith(f"{SALES_EXTRACT_FOLDER}/") & path.endswith(".csv")
                          & ~F.regexp_extract(path, r"([^/]*)$", 1).startswith("_"))


def extract_records(objects: DataFrame) -> DataFrame:
    """(source_file, record_number, record): the data records of the sales extracts among ``objects``, as landed."""
    text = F.regexp_replace("content", "^\uFEFF", "")
    return sales_extracts(objects).select(F.col("path").alias("source_file"), F.posexplode(F.regexp_extract_all(text, F.lit(RECORD), F.lit(0)))) \
        .filter("pos > 0").select("source_file", F.col("pos").cast("bigint").alias("record_number"), F.col("col").alias("record"))


def parse_extracts(objects: DataFrame) -> DataFrame:
    """Typed rows of the sales extracts among ``objects``, with the object path as source_file.

    Fields bind by position; unreadable and missing ones are NULL, surplus ones are dropped.
    """
    return extract_records(objects).select(parsed_record(LANDED_EXTRACT_SCHEMA).alias("r"), "source_file") \
        .select("r.*", "source_file")


def faulty_records(objects: DataFrame) -> DataFrame:
    """The extract records with too few or too many fields, or with values that can't be read."""
    texts = struct_of([(name, StringType()) for name in EXTRACT_COLUMNS])
    bare = F.regexp_replace("record", QUOTED, "")
    fields = (F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1).cast("int")
    read = extract_records(objects).select("*", fields.alias("fields"), parsed_record(LANDED_EXTRACT_SCHEMA).alias("value"),
                                           parsed_record(texts).alias("text"))
    bad = F.concat_ws(",", *[F.when((F.col(f"text.{c}") != "") & F.col(f"value.{c}").isNull(), F.lit(c))
                             for c in EXTRACT_COLUMNS])
    return read.select("source_file", "record_number", "fields", bad.alias("bad_columns"), "record") \
        .filter((F.col("fields") != len(EXTRACT_COLUMNS)) | (F.col("bad_columns") != ""))


def ingest_landing_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed sales extracts and log the Data Reading stage with the rows read."""
    rows = parse_extracts(spark.read.parquet(f"{data_dir}/landing_files.parquet"))
    audit = AuditLog(spark, f"{new_run_folder(spark, 'landing-ingest')}/process_log")
    with audit.stage("Data Reading", file_name=SALES_EXTRACT_FOLDER) as st:
        st.records = rows.count()
    return rows


def landing_record_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed records that don't fit the extract layout to a quarantine and return them."""
    path = new_run_folder(spark, "landing-quarantine")
    faulty_records(spark.read.parquet(f"{data_dir}/landing_files.parquet")).write.parquet(path)
    return spark.read.parquet(path)
