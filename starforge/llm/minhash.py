"""Near-duplicates by shared word shingles: similarity sketches, banding and exact comparison.

A sketch has one coordinate per bin. In each round every shingle is thrown into a bin
by a new hash, and a bin keeps the least hash of the first round that reached it; late
rounds throw all shingles into one bin after the other, so no bin stays empty. Two
sketches agree in a coordinate as often as their documents share shingles.

Documents whose sketches agree in a whole band meet in a bucket. There each is compared
with one hub, the member that shares most buckets, so a group of copies costs one
comparison per copy. What is then still apart is compared with those members that differ
from the hub in the same shingles, since no others can be similar to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.operators.graph import link_components
from starforge.operators.sizing import materialize, sized

SHINGLE_WORDS = 2
SIMILARITY = 80  # per cent
BANDS = 32
BAND_ROWS = 5
PAIRS_PER_TASK_KEY = 256
_KNOWN_WORDS = 1 << 17
_TEXTS_AT_ONCE = 256
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hashes of the words seen so far, started afresh when there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, shingle_words: int, hashes: dict[bytes, int]) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct word shingles.

    Letters A-Z are lower-cased and words end at ASCII white space. Fewer words than a
    shingle has are one shingle; a text without words, or NULL, has none.
    """
    words = (text or "").encode("utf-8").lower().split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    joined = values[:len(words) - width + 1]
    for offset in range(1, width):
        joined = _mixed(joined * _ODD + values[offset:len(words) - width + 1 + offset])
    return np.unique(joined)


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The fast similarity sketch of a non-empty set: ``bins`` coordinates, all filled."""
    filled = np.full(bins, np.iinfo(np.uint64).max)
    first, rounds = 0, 0
    while first < 2 * bins and (first == 0 or filled.max() == np.iinfo(np.uint64).max):
        # Small sets go through many rounds at once; a bin keeps its earliest round's hash in any case.
        rounds = min(max(1, 2 * bins // len(shingles)), 2 * bins - first)
        number = np.arange(first, first + rounds, dtype=np.uint64)[:, None]
        thrown = _mixed(shingles ^ _mixed((number + np.uint64(1)) * _ODD))
        place = np.where(number < bins, thrown % np.uint64(bins), number % np.uint64(bins))
        value = (number << np.uint64(48)) | (_mixed(thrown) >> np.uint64(16))
        np.minimum.at(filled, place.ravel().astype(np.int64), value.ravel())
        first += rounds
    return filled


def sketches(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """(doc_id, n_shingles, set_id, bands): equal sets have equal ``set_id``; it and ``bands`` are NULL for empty sets."""
    @F.pandas_udf("struct<n_shingles:bigint,set_id:binary,bands:array<bigint>>")
    def sketch_texts(texts: pd.Series) -> pd.DataFrame:
        hashes, rows = _WordHashes(), []
        for text in texts:
            shingles = shingle_set(text, shingle_words, hashes)
            if len(shingles):
                own = sketch(shingles, bands * band_rows).reshape(bands, band_rows)
                keys = [xxhash.xxh64_intdigest(band.tobytes()) >> 1 for band in own]
                rows.append((len(shingles), hashlib.md5(shingles.tobytes()).digest(), keys))
            else:
                rows.append((0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "bands"])

    return docs.select("doc_id", sketch_texts("text").alias("s")).select("doc_id", "s.*")


def _hashed_sets(batches: Iterator[pd.DataFrame], shingle_words: int) -> Iterator[pd.DataFrame]:
    """(set_id, shingles) of the texts that have the set named beside them.

    Sets can take more memory than their texts, so they leave the task a few at a time.
    """
    hashes = _WordHashes()
    for batch in batches:
        for at in range(0, len(batch), _TEXTS_AT_ONCE):
            few = batch.iloc[at:at + _TEXTS_AT_ONCE]
            found = [shingle_set(text, shingle_words, hashes) for text in few["text"]]
            # Rows may share a doc_id; only those with the wanted set count, and one of them is enough.
            wanted = [hashlib.md5(s.tobytes()).digest() == bytes(set_id) for s, set_id in zip(found, few["set_id"])]
            yield pd.DataFrame({"set_id": few["set_id"], "shingles": [s.view(np.int64) for s in found]})[wanted]


def _shingle_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(set_id, shingles) for the sets in ``wanted`` (set_id, rep), read from the documents that stand for them."""
    texts = docs.select(F.col("doc_id").alias("rep"), "text").join(sized(wanted).for_join(), "rep").select("set_id", "text")
    return materialize(texts.mapInPandas(lambda batches: _hashed_sets(batches, shingle_words), "set_id binary, shingles array<bigint>")
                       .groupBy("set_id").agg(F.first("shingles").alias("shingles")))


def _side_by_side(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with the ``shingles`` of the set in ``left`` and the ``right_set`` of the one in ``right``.

    Many pairs may name the same set on the right, so its row is repeated and the pairs spread over the copies.
    """
    pairs = materialize(pairs)
    copies = pairs.groupBy("right").agg(F.ceil(F.count(F.lit(1)) / PAIRS_PER_TASK_KEY).alias("copies"))
    named = sets.withColumnRenamed("set_id", "right").join(copies, "right") \
        .select("right", F.col("shingles").alias("right_set"), F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    dealt = pairs.join(copies, "right").withColumn("copy", F.pmod(F.xxhash64("left"), "copies"))
    return dealt.join(sets.withColumnRenamed("set_id", "left"), "left").join(named, ["right", "copy"])


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with the number of shingles that both sets have (``shared``) and the sum of their ``sizes``."""
    return materialize(_side_by_side(pairs, sets).select(
        "left", "left_id", "right", "right_id", (F.size("shingles") + F.size("right_set")).alias("sizes"),
        F.size(F.array_intersect("shingles", "right_set")).cast("bigint").alias("shared")))


def _links(compared: DataFrame, similarity: int) -> DataFrame:
    return compared.filter(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * similarity).select("left_id", "right_id")


def _near_in_size(one: str, other: str, similarity: int) -> Column:
    return F.least(one, other) * 100 >= F.greatest(one, other) * similarity


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    roots = link_components(links, "left_id", "right_id")
    return members.join(roots, members["rep"] == roots["node"], "left") \
        .withColumn("component", F.coalesce("root", "rep")).drop("node", "root")


def _hub_pairs(members: DataFrame, similarity: int) -> tuple[DataFrame, DataFrame]:
    """Each bucket's hub, and every member paired with the hubs of its buckets."""
    width = members.groupBy("band", "key").agg(F.count(F.lit(1)).alias("width"))
    central = members.join(width, ["band", "key"]).groupBy("set_id").agg(F.sum("width").alias("central"))
    ranked = members.join(central, "set_id")
    hubs = materialize(ranked.groupBy("band", "key").agg(F.max_by(
        F.struct(F.col("set_id").alias("right"), F.col("rep").alias("right_id"), F.col("n_shingles").alias("right_size")),
        F.struct("central", -F.col("rep"), "set_id")).alias("hub")).select("band", "key", "hub.*"))
    pairs = members.join(hubs, ["band", "key"]).filter(
        (F.col("set_id") != F.col("right")) & _near_in_size("n_shingles", "right_size", similarity))
    return hubs, pairs.select(F.col("set_id").alias("left"), F.col("rep").alias("left_id"), "right", "right_id").distinct()


def _rest_pairs(members: DataFrame, hubs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs of members around one hub that are still in different components and may be similar.

    ``members`` have a ``component``. A set's differences are the shingles that either it or the hub has, but not both.
    Two sets differ from each other in all their differences except the common ones. At least one of a pair
    is too different from the hub to be linked with it, so the pair can be similar only if the two have many
    differences in common: more than ``needed``, about half of the other's. Then one of them is also among the other's
    rarest, whatever ``needed`` others are left out, and only by these are pairs looked for. Copies that were
    changed in different places have hardly any in common.
    """
    hub_of = members.select("band", "key", F.col("set_id").alias("right"), F.col("component").alias("main"))
    mixed = materialize(members.join(hubs.select("band", "key", "right").join(hub_of, ["band", "key", "right"]), ["band", "key"]))
    apart = mixed.filter("component <> main").select("band", "key").distinct()
    around = mixed.join(apart, ["band", "key"], "left_semi").filter("set_id <> right") \
        .select(F.col("set_id").alias("left"), "rep", "component", "main", "right").distinct()
    differences = F.concat(F.array_except("shingles", "right_set"), F.array_except("right_set", "shingles"))
    near, far = 100 + similarity, 100 - similarity  # sets are similar if near * differences <= far * sum of sizes
    differing = materialize(_side_by_side(around, sets).select(
        F.col("right").alias("hub"), F.col("left").alias("set_id"), "rep", "component", "main", F.size("shingles").alias("size"),
        F.size("right_set").alias("hub_size"), differences.alias("differences")))
    each = differing.select("hub", "set_id", F.explode("differences").alias("shingle"))
    common = each.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("seen")).filter("seen > 1")
    rarest = each.join(common, ["hub", "shingle"]).groupBy("hub", "set_id") \
        .agg(F.array_sort(F.collect_list(F.struct("seen", "shingle"))).alias("common"))
    needed = F.floor((near * F.size("differences") + far * (F.col("hub_size") - F.col("size"))) / (2 * near))
    rest = materialize(differing.join(rarest, ["hub", "set_id"]).select(
        "hub", "set_id", "rep", "component", "main", F.col("common.shingle").alias("common"), needed.cast("int").alias("needed"),
        (near * F.size("differences") - far * F.col("size")).alias("excess")))
    others = rest.filter(F.size("common") > F.col("needed")).select(
        "hub", F.col("set_id").alias("right"), F.col("rep").alias("right_id"), F.col("component").alias("right_component"),
        F.size("common").alias("right_most"), F.col("excess").alias("right_excess"),
        F.explode(F.slice("common", F.lit(1), F.size("common") - F.col("needed"))).alias("shingle"))
    return rest.filter("component <> main") \
        .select("hub", "set_id", "rep", "component", "excess", F.size("common").alias("most"), F.explode("common").alias("shingle")) \
        .join(others, ["hub", "shingle"]) \
        .filter((F.col("component") != F.col("right_component"))
                & (2 * near * F.least("most", "right_most") >= F.col("excess") + F.col("right_excess"))) \
        .select(F.col("set_id").alias("left"), F.col("rep").alias("left_id"), "right", "right_id").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Documents are linked when the distinct word shingles they share are at least
    ``similarity`` per cent of those that either has; ``component_id`` is the least
    doc_id reachable over any number of links. A pair just at the limit is missed
    with a chance of three in a million, a more similar one less often. Documents without words have no
    shingles and are linked with nothing. Rows without a doc_id take the component of
    documents with the same shingles, NULL if there are none. Repeated rows stay; an
    empty table gives an empty result; other columns of ``docs`` are not read.
    """
    found = materialize(sketches(docs, shingle_words))
    sets = materialize(found.filter("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    banded = sets.select("set_id", "rep", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    members = materialize(banded.join(sized(shared).for_join(), ["band", "key"]))
    hubs, pairs = _hub_pairs(members, similarity)
    shingles = _shingle_sets(docs, members.select("set_id", "rep").distinct(), shingle_words)
    compared = _compared(pairs, shingles)
    links = _links(compared, similarity)
    members = materialize(_labelled(members, links))
    rest = _compared(_rest_pairs(members, hubs, shingles, similarity), shingles)
    links = links.unionByName(_links(rest, similarity))
    classes = _labelled(sets.select("set_id", "rep"), links).select("set_id", "component")
    return found.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component"))
        .alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs; the one with the least id of each is kept."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
