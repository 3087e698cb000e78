"""Phrases whose words belong together, counted over a dictionary of text chunks.

Texts are parsed prefix-free: wherever the hash of two neighbouring words hits a fixed
remainder, one chunk ends with these two words and the next begins with them. As the
content alone decides, repeated passages fall into the same chunks wherever they stand.
Chunks are counted once over the corpus, and word runs are then counted inside each
different chunk, times its frequency. A run that lies within the two shared words belongs
to the later chunk, so that every occurrence counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.batches import Words, byte_set, joined, slices
from offerlake.llm.text import stored_tidily

# Text bytes handled at once, when cutting and when counting, and the average number of words between two triggers.
_CUT = 1 << 21
_COUNT = 3 << 20
_SPACING = 16
# Words end at blanks; pieces, which no phrase crosses, at these marks and at line ends.
_MARKS = byte_set(*[(ord(c), ord(c)) for c in ".,;:!?"], (10, 13))
_BREAKS = _MARKS | byte_set((32, 32), (9, 9))
_SPACE = byte_set((32, 32), (10, 10))
# Random odd weights of the bytes in a word's hash.
_BYTES = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)


def _chunks(overlap: int):
    """Cuts texts into chunks that share ``overlap`` words with the next."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _CUT):
            words = Words(batch["text"], _BREAKS)
            n = len(words)
            if not n:
                continue
            marks = np.append(np.int32(0), np.cumsum(_MARKS[words.source], dtype=np.int32))
            piece = marks[words.start]  # Every text ends with a line feed, so pieces of two texts differ.
            window = np.add.reduceat(_BYTES[words.data], words.at[:-1], dtype=np.uint32).astype(np.uint64)
            for _ in range(overlap - 1):
                window[:-1] = window[:-1] * np.uint64(0x9E3779B97F4A7C15) + window[1:]
            # A trigger starts ``overlap`` words that lie in one piece.
            whole = np.append(piece[overlap - 1:] == piece[:max(n - overlap + 1, 0)], np.zeros(min(n, overlap - 1), bool))
            hit = whole & ((window ^ (window >> np.uint64(29))) % np.uint64(_SPACING) == 0)
            opens = np.diff(piece, prepend=-1) > 0
            starts = np.flatnonzero(hit | opens)
            following = np.append(starts[1:], n)
            last = np.append(opens[starts[1:]], True)
            ends = np.where(last, following, following + overlap)
            text, at = words.data.tobytes(), words.at
            chunks = pa.array([text[a:b] for a, b in zip(at[starts].tolist(), (at[ends] - 1).tolist())], pa.binary())
            yield from pa.table({
                "lang": batch["lang"].take(pa.array(words.text[starts])), "chunk": chunks.cast(pa.string()),
                "last": pa.array(last)}).group_by(["lang", "chunk", "last"]).aggregate([([], "count_all")]).rename_columns(
                    ["lang", "chunk", "last", "n"]).to_batches()

    return cut


def _runs(longest: int, lengths: range):
    """Counts the runs of so many words in chunks made for ``longest``; the empty run counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "chunk", _COUNT):
            words = Words(batch["chunk"], _SPACE)
            number, names = words.encode()
            chunk = words.text
            coded = batch["lang"].dictionary_encode()
            last = batch["last"].to_numpy(zero_copy_only=False)[chunk]
            ends = np.append(np.flatnonzero(np.diff(chunk)) + 1, len(words))
            left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(words))
            # Shorter runs near the end of a chunk lie within the words that the next one begins with.
            at = np.flatnonzero(last | (left >= longest))
            left, times = left[at], batch["n"].to_numpy()[chunk[at]]
            run = coded.indices.to_numpy()[chunk[at]].astype(np.int64)
            lang, phrase = np.arange(len(coded.dictionary)), pa.array([""] * len(coded.dictionary), pa.large_string())
            for length in range(lengths.stop):
                if length:
                    fits = left >= length
                    at, left, times = at[fits], left[fits], times[fits]
                    # A run is numbered by the run without its last word, and that word.
                    keys, run = np.unique(run[fits] * len(names) + number[at + length - 1], return_inverse=True)
                    shorter, word = np.divmod(keys, len(names))
                    lang = lang[shorter]
                    phrase = joined(phrase.take(pa.array(shorter)), names.take(pa.array(word)), "")
                if length not in lengths:
                    continue
                n = np.zeros(len(lang), np.int64)
                np.add.at(n, run, times)
                yield pa.RecordBatch.from_arrays(
                    [coded.dictionary.take(pa.array(lang)), pc.utf8_rtrim(phrase, " ").cast(pa.string()), pa.array(n)],
                    ["lang", "phrase", "n"])

    return count


def phrase_counts(docs: DataFrame, longest: int, min_count: int) -> DataFrame:
    """How often each run of 1 to ``longest`` words occurs in each ``lang``, if at least ``min_count``
    times. The empty phrase holds the number of all words.

    The longest runs are counted in a pass of their own, each pass leaving no shuffle files to the next."""
    chunks = docs.mapInArrow(_chunks(longest - 1), "lang string, chunk string, last boolean, n long")
    dictionary = stored_tidily(chunks.groupBy("lang", "chunk", "last").agg(F.sum("n").alias("n")), "chunks")
    passes = []
    for lengths in (range(longest), range(longest, longest + 1)):
        runs = dictionary.mapInArrow(_runs(longest, lengths), "lang string, phrase string, n long")
        counts = runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        passes.append(stored_tidily(counts.where((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrases"))
    return passes[0].unionByName(passes[1])


def _part(words: str, first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(words, first, count), " ")


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(18,0)")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Cuts every phrase of two or more words where its two parts go together least.

    Adds a, l and r, the counts of phrase and parts, and score, a * a / (l * r) in millionths.
    """
    size = F.size("words")
    phrases = counts.withColumn("words", F.split("phrase", " ")).where(size > 1)
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part("words", 1, F.col("k")).alias("left"),
                       _part("words", F.col("k") + 1, size).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    million = F.lit(1_000_000).cast("decimal(7,0)")
    ratio = F.call_function("div", million * (_exact("a") * _exact("a")), _exact("l") * _exact("r"))
    worst = F.min(F.struct(ratio.alias("score"), "k", "l", "r")).alias("worst")
    return cuts.groupBy("lang", "phrase", "a").agg(worst).select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")


def covered_phrases(counts: DataFrame, percent: int) -> DataFrame:
    """Phrases that lie within a longer one which occurs at least ``percent`` % as often."""
    size = F.size("words")
    longer = counts.withColumn("words", F.split("phrase", " ")).where(size > 2).select("lang", "words", F.col("n").alias("longer"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(
        F.sequence(F.lit(1), size - m + 1), lambda i: F.array_join(F.slice("words", i, m), " "))))
    most = longer.select("lang", "longer", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("longer").alias("longer"))
    return most.join(counts, ["lang", "phrase"]).where(100 * F.col("longer") >= percent * F.col("n")).select("lang", "phrase")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, min_count: int = 10,
                 percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language.

    Words are separated by spaces and tabs, A-Z are lower-cased, and phrases don't cross the marks
    ``.,;:!?`` or line ends. Phrases occur ``min_count`` times or more; one within a longer phrase that is
    at least ``percent`` % as frequent goes. Returns lang, rank, phrase, a, l, r (counts of the phrase and of
    its parts), n (words of the language) and score; ties go to the more frequent phrase, then
    by phrase. A missing language is ``und``; null and empty texts have no words; repeated rows count
    each. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = phrase_counts(texts, longest, min_count)
    n = counts.where(F.col("phrase") == "").select("lang", "n")
    frequent = counts.where(F.col("phrase") != "")
    kept = score_phrases(frequent).join(covered_phrases(frequent, percent), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
