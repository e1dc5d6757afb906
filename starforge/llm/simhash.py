"""SimHash near-duplicates found with multi-index hashing.

A fingerprint is cut into segments. Two fingerprints within the allowed distance
differ by at most one bit in some segment, so looking up every value one bit away
from a segment finds all partners without comparing all pairs. The candidates'
whole distances are then checked inside the join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.operators.graph import link_components
from starforge.operators.sizing import materialize, sized

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    Letters A-Z are lower-cased and words end at ASCII white space. A bit is set
    when more than half of the shingles' XXH64 hashes have it. A text with fewer
    words than a shingle is one shingle; a text without words (or NULL) gives 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.dtype(">u8"), n)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, n, _BLOCK):
        bits = np.unpackbits(hashes[start:start + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long) for every row of ``docs``."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """Bit ranges such that partners differ by at most one bit in one of them."""
    count = max_distance // 2 + 1
    return [(BITS * i // count, BITS * (i + 1) // count) for i in range(count)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (left_id, right_id) between different fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one row per distinct ``fingerprint`` with its ``rep`` id. Of two
    segments one bit apart, only the one with the bit set looks the other up.
    """
    def keyed(number: int, value: Column) -> Column:
        return F.struct(F.lit(number).alias("segment"), value.alias("value"))

    def all_keyed(number: int, values: Column) -> Column:
        return F.transform(values, lambda value: keyed(number, value))

    stored, probes = [], []
    for number, (low, high) in enumerate(_segments(max_distance)):
        value = F.col("fingerprint").bitwiseAND(F.lit(_signed(((1 << high) - 1) ^ ((1 << low) - 1))))
        cleared = [value.bitwiseAND(F.lit(_signed(((1 << BITS) - 1) ^ (1 << bit)))) for bit in range(low, high)]
        stored.append(keyed(number, value))
        probes.append(all_keyed(number, F.array_distinct(F.array(value, *cleared))))
    table = prints.select(F.col("fingerprint").alias("right_print"), F.col("rep").alias("right_id"),
                          F.inline(F.array(*stored)))
    ball = prints.select(F.col("fingerprint").alias("left_print"), F.col("rep").alias("left_id"),
                         F.inline(F.concat(*probes)))
    distance = F.bit_count(F.col("left_print").bitwiseXOR(F.col("right_print")))
    return ball.join(table, ["segment", "value"]) \
        .filter((distance <= max_distance) & (F.col("left_print") != F.col("right_print"))) \
        .select("left_id", "right_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the least doc_id reachable over any
    number of links. Equal fingerprints are reduced to one row before the search,
    so a large group of copies costs one lookup. Empty and NULL texts share
    fingerprint 0 and are linked like others. Rows without a doc_id keep their
    fingerprint and take the component of the documents they match, NULL if none.
    Repeated rows stay; an empty table gives an empty result; other columns of
    ``docs`` are not read.
    """
    found = materialize(fingerprints(docs, shingle_words))
    prints = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")))
    roots = link_components(near_links(prints, max_distance), "left_id", "right_id")
    classes = prints.join(roots, prints["rep"] == roots["node"], "left") \
        .select("fingerprint", F.coalesce("root", "rep").alias("component_id"))
    return found.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the least of its near-duplicate group.

    Columns stay as they are. Rows repeated under one doc_id, and rows without
    one, are kept.
    """
    dropped = near_duplicates(docs, shingle_words, max_distance).filter("doc_id <> component_id").select("doc_id")
    return docs.join(sized(dropped.distinct()).for_join(), "doc_id", "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hex digits."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
