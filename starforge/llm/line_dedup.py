"""Remove passages that repeat across documents, wherever in a line they begin or end.

Every stretch of as many words as a passage needs is compared with all others, and
neighbouring ones that occurred before are joined to whole passages. Neighbouring
stretches mostly have the same least gram, and so form a block. Equal stretches have
the same least gram too, so blocks whose gram occurs once are left out early. Within a
copied text whole blocks are equal and compared as one; only blocks that share their
gram with a different one, as at the ends of a copied passage, are compared stretch
by stretch.

Lines that all occurred before, though not next to each other, are found by a digest
of each line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from starforge.operators.sizing import materialize, sized

MIN_WORDS = 50
LINES = "array<struct<line:int,start:bigint,end:bigint,n_words:int,digest:binary>>"
BLANKS = " \t\n\r\v\f"
_IS_BLANK = np.isin(np.arange(256), list(BLANKS.encode()))
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_BLOCK = 1 << 17


def text_lines(text: str | None) -> list[dict]:
    """The lines of a text that hold words: number, place in code points (end exclusive), words and digest.

    Letters A-Z count as small, and white space between words as one space. A line's
    place is that of its words, without the white space around them.
    """
    out, start = [], 0
    for line in (text or "").split("\n"):
        words = line.encode("utf-8").lower().split()
        if words:
            out.append({"line": len(out), "start": start + len(line) - len(line.lstrip(BLANKS)),
                        "end": start + len(line.rstrip(BLANKS)), "n_words": len(words),
                        "digest": xxhash.xxh3_128_digest(b" ".join(words))})
        start += len(line) + 1
    return out


def _lines(texts: pd.Series) -> pd.Series:
    return pd.Series([text_lines(t) for t in texts], dtype=object)


def _word_hashes(text: str | None) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in (text or "").encode("utf-8").lower().split()], np.uint64)


def _word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends, in code points."""
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    edges = np.flatnonzero(np.diff(~_IS_BLANK[data], prepend=False, append=False))
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[edges]
    return points[::2], points[1::2]


def _joined(left: np.ndarray, right: np.ndarray, factor: int) -> np.ndarray:
    mixed = left[:len(right)] * np.uint64(factor) + right
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _stretch_hashes(words: np.ndarray, size: int, factor: int = _FACTORS[0]) -> np.ndarray:
    """A hash of every ``size`` words in a row, put together from those of 1, 2, 4, ... words."""
    if len(words) < size:
        return words[:0]
    out, done, part, width = None, 0, words, 1
    while True:
        if size & width:
            out = part if out is None else _joined(out, part[done:], factor)
            done += width
        if done == size:
            return out[:len(words) - size + 1]
        part, width = _joined(part, part[width:], factor), 2 * width


def _blocks(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gram, first, last) of each block: neighbouring stretches of ``min_words`` that have their least gram in one place.

    Grams have half the words of a stretch. Of equal grams in a stretch the first counts, so no stretch occurs twice in a block.
    """
    gram = (min_words + 1) // 2
    least, width, span = _stretch_hashes(words, gram), 1, min_words - gram + 1
    place = np.arange(len(least))

    def lesser(shift, count):
        later = least[shift:][:count] < least[:count]
        return np.where(later, least[shift:][:count], least[:count]), np.where(later, place[shift:][:count], place[:count])

    while 2 * width <= span:
        (least, place), width = lesser(width, len(least) - width), 2 * width
    least, place = lesser(span - width, len(words) - min_words + 1)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return least[first], first, np.append(first[1:], len(place)) - 1


def _shared_blocks(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, word, gram, block, starts, ends, digests): blocks whose gram occurs in another one too.

    ``word`` is the number of the first word; the arrays have an entry for each stretch. Equal blocks
    have equal ``gram`` and ``block``, equal stretches equal ``gram`` and digest.
    """
    @F.pandas_udf("array<bigint>")
    def block_grams(texts: pd.Series) -> pd.Series:
        def one(text):
            words = _word_hashes(text)
            if len(words) < min_words:
                return []
            values, counts = np.unique(_blocks(words, min_words)[0], return_counts=True)
            return np.repeat(values, np.minimum(counts, 2)).view(np.int64)
        return pd.Series([one(t) for t in texts], dtype=object)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts, held = [], [], 0
            for row, (text, shared) in enumerate(zip(batch["text"], batch["grams"])):
                text = text.as_py()
                words = _word_hashes(text)
                grams, first, last = _blocks(words, min_words)
                kept = np.isin(grams, shared.values.to_numpy().view(np.uint64))
                grams, first, last = grams[kept], first[kept], last[kept]
                sizes = last - first + 1
                at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                starts, ends = _word_places(text)
                # Together the first and the last stretch hold all words of the block.
                whole = _stretch_hashes(words, min_words, _FACTORS[1])
                rows.append(np.full(len(first), row))
                parts.append((first, grams, _joined(whole[first], whole[last], _FACTORS[0]), sizes, starts[at],
                              ends[at + min_words - 1], _stretch_hashes(words, min_words)[at]))
                held += len(at)
                if held >= _BLOCK or row == len(batch) - 1:
                    word, gram, block, sizes, *lists = map(np.concatenate, zip(*parts))
                    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                    starts, ends, digests = (pa.ListArray.from_arrays(offsets, pa.array(x.view(np.int64))) for x in lists)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(np.concatenate(rows))), pa.array(word), pa.array(gram.view(np.int64)),
                         pa.array(block.view(np.int64)), starts.cast(pa.list_(pa.int32())), ends.cast(pa.list_(pa.int32())), digests],
                        ["doc_id", "word", "gram", "block", "starts", "ends", "digests"])
                    rows, parts, held = [], [], 0

    grams = materialize(docs.select("doc_id", F.explode(block_grams("text")).alias("gram")))
    shared = grams.groupBy("gram").count().filter("count > 1")
    in_docs = sized(grams.join(shared, "gram", "left_semi").groupBy("doc_id").agg(F.collect_set("gram").alias("grams")))
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(name, T.LongType()) for name in ("word", "gram", "block")),
                           *(T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("starts", "ends")),
                           T.StructField("digests", T.ArrayType(T.LongType()))])
    return materialize(docs.join(in_docs.for_join(), "doc_id").select("doc_id", "text", "grams").mapInArrow(blocks, schema))


def _joined_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the number of their ``run``: rows in a row whose first places follow each other too.

    A row stands for ``size`` stretches from ``word`` on, which occurred first from ``kept`` on.
    """
    in_order = Window.partitionBy(*keys).orderBy("word")
    follows = F.lag(F.struct(F.col("word") + F.col("size"), F.col("kept.doc_id"), F.col("kept.word") + F.col("size"))).over(in_order) \
        .eqNullSafe(F.struct("word", "kept.doc_id", "kept.word"))
    return rows.withColumn("begins", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("begins").over(in_order))


def _first_places(found: DataFrame) -> DataFrame:
    """(gram, block, from, size, kept): where the stretches of each block occurred first, if the block or a part of it repeats."""
    place = F.struct("doc_id", "word", F.col("starts")[0].alias("start"))
    firsts = materialize(found.groupBy("gram", "block").agg(F.min(place).alias("kept"), F.max(place).alias("last"),
                                                            F.first(F.size("starts")).alias("size")))
    several = sized(firsts.groupBy("gram").count().filter("count > 1").select("gram")).for_join()
    equal = firsts.join(several, "gram", "left_anti").filter("kept <> last") \
        .select("gram", "block", F.lit(0).alias("from"), "size", "kept")

    unlike = sized(firsts.join(several, "gram", "left_semi").select("gram", "block", "kept.doc_id", "kept.word")).for_join()
    own = F.struct("doc_id", (F.col("word") + F.col("from")).alias("word"), F.col("s.starts").cast("bigint").alias("start"))
    stretches = materialize(found.join(unlike, ["gram", "block", "doc_id", "word"])
                            .select("gram", "block", "doc_id", "word", F.posexplode(F.arrays_zip("starts", "digests")).alias("from", "s"))
                            .select("gram", "block", "from", F.col("s.digests").alias("digest"), own.alias("own")))
    before = sized(stretches.groupBy("gram", "digest").agg(F.min("own").alias("before"), F.max("own").alias("last"))
                   .filter("before <> last").drop("last")).for_join()
    each = stretches.join(before, ["gram", "digest"], "left") \
        .select("gram", "block", F.col("from").alias("word"), F.lit(1).alias("size"), F.coalesce("before", "own").alias("kept")) \
        .dropDuplicates(["gram", "block", "word"])
    parts = _joined_runs(each, ["gram", "block"]).groupBy("gram", "block", "run") \
        .agg(F.min("word").alias("from"), F.count("*").cast("int").alias("size"), F.min("kept").alias("kept")).drop("run")
    return equal.unionByName(parts)


def _whole_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Passages that occurred before as a whole: neighbouring stretches whose first places are neighbours too."""
    found = _shared_blocks(docs, min_words)
    later = found.drop("digests").join(_first_places(found), ["gram", "block"]) \
        .select("doc_id", (F.col("word") + F.col("from")).alias("word"), "size", F.col("starts")[F.col("from")].alias("start"),
                F.col("ends")[F.col("from") + F.col("size") - 1].alias("end"), "kept") \
        .filter((F.col("doc_id") != F.col("kept.doc_id")) | (F.col("word") != F.col("kept.word"))) \
        .repartition("doc_id").dropDuplicates(["doc_id", "word"])
    return _joined_runs(later, ["doc_id"]).groupBy("doc_id", "run") \
        .agg(F.min("start").cast("bigint").alias("start"), F.max("end").cast("bigint").alias("end"),
             (F.sum("size") + min_words - 1).cast("long").alias("n_words"), F.min_by("kept", "word").alias("kept"))


def _repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines that occurred before and hold ``min_words`` words with the repeated lines next to them."""
    lines = materialize(docs.select("doc_id", F.inline(F.pandas_udf(_lines, LINES)("text"))))
    place = F.struct("doc_id", "start")
    firsts = materialize(lines.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
                         .filter("kept <> last").select("digest", "kept"))
    later = lines.join(firsts, "digest").filter(place != F.col("kept")).repartition("doc_id") \
        .dropDuplicates(["doc_id", "line"])
    in_doc = Window.partitionBy("doc_id")
    run = later.withColumn("run", F.col("line") - F.row_number().over(in_doc.orderBy("line")))
    return run.withColumn("run_words", F.sum("n_words").over(Window.partitionBy("doc_id", "run"))) \
        .filter(F.col("run_words") >= min_words)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, start, end, n_words, kept_doc_id, kept_start): the passages to remove and where each one stays.

    A passage is ``min_words`` words or more that stood in the same order before, in
    a document with a smaller doc_id or further up in the same one; line breaks, white
    space and the case of A-Z don't matter. Lines that occurred before in different
    places are listed one by one if those in a row hold ``min_words`` words together.
    Passages first seen in different places may overlap. NULL and empty texts have
    none. Rows repeated under one doc_id count as one document; rows without a doc_id
    are left alone, as are other columns.
    """
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    columns = ["doc_id", "start", "end", F.col("n_words").cast("long").alias("n_words"),
               F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start")]
    found = _whole_passages(docs, min_words).select(*columns, F.lit(0).alias("part")) \
        .unionByName(_repeated_lines(docs, min_words).select(*columns, F.lit(1).alias("part")))
    before = Window.partitionBy("doc_id").orderBy("start", "part").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max(F.when(F.col("part") == 0, F.col("end"))).over(before)
    return found.withColumn("covered", covered).filter("part = 0 or covered is null or covered < end").drop("part", "covered")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the spans of ``passages`` (doc_id, start, end); rows and other columns stay as they are."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        def one(text, begin, finish):
            if text is None or begin is None:
                return text
            out, at = [], 0
            for start, end in sorted(zip(begin, finish)):
                out.append(text[at:start])
                at = max(at, min(end + 1, len(text)))  # with the white space after it
            return "".join([*out, text[at:]])
        return pd.Series([one(*row) for row in zip(texts, starts, ends)], dtype=object)

    spans = passages.groupBy(F.col("doc_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    rows = docs.select(F.struct("*").alias("row")).join(spans, F.col("row.doc_id") == F.col("id"), "left")
    text = cut("row.text", "spans.start", "spans.end")
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of 50 words or more in all documents that were seen in an earlier document or place."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
