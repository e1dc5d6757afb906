"""Stretches of text in which the same words come round again and again, as a model stuck in a loop writes them.

A text is read word by word. Each completed block of a power-of-two size waits as a
catcher for its own words to come back: when a new word ends a copy of a block, the
two copies span a square (the same words twice in a row), which is followed back to
its first word and then grows with every word that keeps its period. A square that
lasts long enough is a run. A block waits only for periods of about its own size, so
few blocks wait for any word.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

LEAST_REPEATS = 4
LEAST_WORDS = 6
_FACTOR = 0x9E3779B97F4A7C15  # odd, so powers of it can shift a block's hash
_MASK = (1 << 64) - 1
_RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _primitive(word_ids: list[int]) -> bool:
    """False when the words are a shorter sequence several times over."""
    size, rest, prime = len(word_ids), len(word_ids), 2
    while rest > 1:
        if prime * prime > rest:
            prime = rest
        if rest % prime == 0:
            part = size // prime
            if word_ids[part:] == word_ids[:-part]:
                return False
            while rest % prime == 0:
                rest //= prime
        prime += 1
    return True


class RunFinder:
    """Finds the runs of a sequence of word numbers while it is appended to.

    A run is a longest stretch in which words one period apart are equal, with at
    least ``least_repeats`` periods (two or more) and ``least_words`` words; its
    period is the smallest one it has.
    """

    def __init__(self, least_repeats: int = LEAST_REPEATS, least_words: int = LEAST_WORDS):
        self.least_repeats, self.least_words = least_repeats, least_words
        self.words: list[int] = []
        self.runs: list[tuple[int, int, int]] = []
        self._sums = np.zeros(1, np.uint64)  # of the words before each place, weighted by powers of the factor
        self._catchers: dict[int, list[int]] = {}  # how a block ends -> the places where such blocks end
        self._open: dict[int, int] = {}  # period -> first word of the square that reaches the newest word

    def extend(self, word_ids: Iterable[int]) -> None:
        """Append words, numbered from 0 to 2**31; runs that they end are added to ``runs``."""
        new, first = np.fromiter(word_ids, np.int64), len(self.words)
        self._weigh(new, first)
        words, catchers, grown = self.words, self._catchers, self._open
        # Blocks of two words or more are known by their last two; single words only serve periods that these can't.
        step = 1 if self._block(1) == 1 else 2
        endings = new if step == 1 else new + (np.concatenate([[words[-1] if words else 0], new[:-1]])[:len(new)] << 31)
        for place, (word, ending) in enumerate(zip(new.tolist(), endings.tolist()), first):
            words.append(word)
            if grown:
                self._advance(place)
            ends = catchers.get(ending)
            if ends:
                self._catch(place, ends)
            if step == 1 or place & 1:
                if ends is None:
                    catchers[ending] = [place]
                else:
                    ends.append(place)

    def finish(self) -> list[tuple[int, int, int]]:
        """All runs as (start, length, period), by start and period."""
        for period, start in self._open.items():
            self._close(start, len(self.words), period)
        self._open.clear()
        return sorted(self.runs, key=lambda run: (run[0], run[2]))

    def _weigh(self, new: np.ndarray, first: int) -> None:
        powers = np.full(len(new), _FACTOR, np.uint64)
        if len(new):
            powers[0] = pow(_FACTOR, first, 1 << 64)
        values = (new.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers, dtype=np.uint64)
        self._sums = np.concatenate([self._sums, self._sums[-1] + np.cumsum(values, dtype=np.uint64)])

    def _block(self, period: int) -> int:
        """The greatest block size of which every run of this period holds a whole block and its copy."""
        return 1 << (((self.least_repeats - 1) * period + 1) // 2).bit_length() - 1

    def _advance(self, place: int) -> None:
        word, words = self.words[place], self.words
        for period in [p for p in self._open if words[place - p] != word]:
            self._close(self._open.pop(period), place, period)

    def _close(self, start: int, end: int, period: int) -> None:
        if end - start >= max(self.least_words, self.least_repeats * period):
            self.runs.append((start, end - start, period))

    def _catch(self, place: int, ends: list[int]) -> None:
        """Ask the blocks that end like the newest words whether their copy ends here."""
        grown, expired = self._open, False
        for end in ends:
            period = place - end
            size = self._block(period)
            if (end + 1) & (size - 1):  # too far away for any block that ends there, now and from now on
                expired = True
            elif not any(period % p == 0 and start <= place - period + 1 for p, start in grown.items()) \
                    and self._equal(end, place, size):
                self._open_square(place, period, size)
        if expired:
            ends[:] = [end for end in ends if not (end + 1) & (self._block(place - end) - 1)]

    def _equal(self, end: int, place: int, size: int) -> bool:
        old = int(self._sums[end + 1]) - int(self._sums[end + 1 - size])
        new = int(self._sums[place + 1]) - int(self._sums[place + 1 - size])
        return (old * pow(_FACTOR, place - end, 1 << 64) - new) & _MASK == 0

    def _open_square(self, place: int, period: int, size: int) -> None:
        words, start = self.words, place - period
        while start >= 0 and words[start] == words[start + period]:
            start -= 1
        if place - period - start >= size and _primitive(words[place - period + 1:place + 1]):
            self._open[period] = start + 1


def find_runs(text: str | None, least_repeats: int = LEAST_REPEATS, least_words: int = LEAST_WORDS) \
        -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text as (start, length, period) in words, and the text with one period left of each."""
    words = (text or "").encode("utf-8").split()
    finder = RunFinder(least_repeats, least_words)
    finder.extend(map({}.setdefault, words, count()))
    runs = finder.finish()
    if runs:
        repeated = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            repeated[start + period] += 1
            repeated[start + length] -= 1
        words = [word for word, depth in zip(words, np.cumsum(repeated).tolist()) if not depth]
    return runs, b" ".join(words).decode("utf-8")


def collapse_runs(docs: DataFrame, least_repeats: int = LEAST_REPEATS, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` as (doc_id, runs, collapsed), a row for each row.

    Words end at ASCII white space and are numbered from 0. ``runs`` lists the
    runs of the text by start and period; ``collapsed`` is the text, its words
    joined by single spaces, without what comes after a run's first period. A NULL or
    empty text has no runs and an empty ``collapsed``. Repeated rows, rows without a
    doc_id and rows of equal doc_id are treated each on its own; an empty table gives
    an empty result; other columns of ``docs`` are not read.
    """
    @F.pandas_udf(f"struct<runs:array<{_RUN}>,collapsed:string>")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = [find_runs(text, least_repeats, least_words) for text in texts]
        return pd.DataFrame({"runs": [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs, _ in found],
                             "collapsed": [text for _, text in found]})

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def _strongest(runs: Column) -> Column:
    """The run with most periods; ties go to the earliest, then to the shortest period."""
    ranked = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("early"),
                                                  (-r["period"]).alias("short"), r["length"].alias("length")))
    return F.array_max(ranked)


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its strongest run, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]),
                                                   F.lit("\n")))
    best = F.col("best")
    return collapse_runs(docs).withColumn("best", _strongest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-best["early"]).alias("start"), best["length"].alias("length"),
        (-best["short"]).alias("period"), F.expr("1000 * best.length div -best.short").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
