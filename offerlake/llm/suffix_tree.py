"""Language-model scores from a probabilistic suffix tree over words.

The root knows how often every word of the training texts occurs. A context, one or more words
in a row, joins the tree if it is frequent enough and if the words that follow it
differ in distribution from those that follow its own suffix. A word is scored by
the longest context in the tree that precedes it. What a context does not list goes to its
suffix with the probability that is left, so that all probabilities add up to one.

The least count is the same for every corpus, so the tree grows with the texts. It is kept in
tables and never gathered in one place. Texts are cut into chunks; each chunk asks once for
every different run of words in it. Runs are dealt to parts by hash. A part adds up the counts
that chunks send with their questions, numbers the frequent runs and answers each chunk. Runs
are asked for one word longer each time, and only if the shorter runs in them are frequent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.text import stored_tidily, version

# The end of a text, counted like a word.
_END = b""
# Words in a chunk, and words of all texts for each part.
_CHUNK = 1 << 21
_PART = 1 << 22
# A run's key is the number of the run without its last word, then the last word's number in so many bits.
_WORD_BITS = 30
# Spreads keys evenly over 64 bits, and its inverse.
_MIX = 0x9E3779B97F4A7C15
_UNMIX = pow(_MIX, -1, 1 << 64)
_DISCOUNT = 0.5
_ANSWER = "chunk long, part long, numbers binary, seen binary"


def _tokens(text: str) -> list[bytes]:
    """Blank-separated words with A-Z lower-cased, and the end. Bytes split and lower-case
    by ASCII rules only."""
    return [*text.encode().lower().split(), _END]


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, the first bytes of all before the second ones."""
    columns = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return values.nbytes.to_bytes(8, "little") + pa.compress(columns.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, dtype: type = np.int64) -> np.ndarray:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _pack_numbers(numbers: np.ndarray) -> bytes:
    """Rising numbers among -1, as steps from one to the next, 0 for -1."""
    return _pack(np.diff(np.maximum.accumulate(numbers + 1), prepend=0))


def _unpack_numbers(data: bytes) -> np.ndarray:
    steps = _unpack(data)
    return np.where(steps > 0, np.cumsum(steps) - 1, -1)


def _join_numbers(rows: pa.Table) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *map(_unpack_numbers, rows["numbers"].to_pylist())])


def _join(rows: pa.Table, column: str, dtype: type = np.int64) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *[_unpack(x, dtype) for x in rows[column].to_pylist()]])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts: the hashes of their different words, sorted, and the place of each word there."""
    ids, versions, train, places = [], [], [], []
    index: defaultdict = defaultdict()
    index.default_factory = index.__len__

    def flush() -> pa.RecordBatch:
        hashes = pd.util.hash_array(np.array(list(index), object), categorize=False)
        words, at = np.unique(hashes, return_inverse=True)
        row = [pa.array([ids], pa.list_(kind)), pa.array([versions], pa.list_(pa.int64())),
               pa.array([train], pa.list_(pa.bool_())), pa.array([[len(p) for p in places]], pa.list_(pa.int64())),
               pa.array([_pack(at[np.concatenate(places)].astype(np.int32))], pa.binary()),
               pa.array([_pack_sorted(words)], pa.binary())]
        for held in (ids, versions, train, places, index):
            held.clear()
        return pa.RecordBatch.from_arrays(row, ["ids", "versions", "train", "sizes", "places", "words"])

    size = 0
    for batch in batches:
        kind = batch["id"].type
        for i, v, text, t in zip(*(batch[c] for c in ("id", "version", "text", "train"))):
            tokens = _tokens(text.as_py())
            places.append(np.fromiter(map(index.__getitem__, tokens), np.int32, len(tokens)))
            ids.append(i.as_py())
            versions.append(v.as_py())
            train.append(t.as_py())
            size += len(tokens)
            if size >= _CHUNK:
                yield flush()
                size = 0
    if ids:
        yield flush()


def _questions(chunk: dict, keys: np.ndarray, at: np.ndarray, parts: int) -> pa.Table:
    """The chunk's sorted keys by part, with their counts in training texts. ``at`` is the place of
    each word's key, or -1."""
    train = np.repeat(np.array(chunk["train"], bool), chunk["sizes"])
    counts = np.bincount(at[train & (at >= 0)], minlength=len(keys))
    part, starts = np.unique((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), return_index=True)
    return pa.table({
        "part": pa.array(part.astype(np.int64)), "chunk": pa.array([chunk["chunk"]] * len(part), pa.int64()),
        "keys": pa.array([_pack_sorted(k) for k in np.split(keys, starts[1:])][:len(part)], pa.binary()),
        "counts": pa.array([_pack(n) for n in np.split(counts, starts[1:])][:len(part)], pa.binary())})


def _ask_words(parts: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                chunk = batch.slice(i, 1).to_pylist()[0]
                yield from _questions(chunk, _unpack_sorted(chunk["words"]), _unpack(chunk["places"], np.int32),
                                      parts).to_batches()

    return ask


def _runs(chunk: dict, numbers: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of two words, of three and so on: their sorted keys, the place there of the run that
    ends with each word, and the place of the run before each word among the shorter ones. Places
    are -1 where a shorter run is not frequent. ``numbers`` has the answers for all shorter runs."""
    at = _unpack(chunk["places"], np.int32)
    ends = np.cumsum(chunk["sizes"]) - 1
    word = numbers[0][at]
    for known in numbers:
        number = np.where(at >= 0, known[at], -1) if len(known) else np.full(len(at), -1)
        number[ends] = -1
        before = np.concatenate([[-1], number[:-1]])
        context = np.where(before >= 0, np.concatenate([[-1], at[:-1]]), -1)
        both = np.flatnonzero((before >= 0) & (word >= 0))
        keys, place = np.unique(((before[both] << _WORD_BITS) | word[both]).astype(np.uint64) * np.uint64(_MIX),
                                return_inverse=True)
        at = np.full(len(at), -1)
        at[both] = place
        yield keys, at, context


def _by_length(answers: pa.Table) -> list[pa.Table]:
    answers = answers.sort_by([("length", "ascending"), ("part", "ascending")])
    lengths = answers["length"].to_numpy()
    return [answers.filter(pa.array(lengths == n)) for n in range(1, max(lengths, default=0) + 1)]


def _ask_runs(parts: int):
    def ask(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = chunks.to_pylist()[0]
        *_, (keys, at, _) = _runs(chunk, [_join_numbers(a) for a in _by_length(answers)])
        return _questions(chunk, keys, at, parts)

    return ask


def _answer(parts: int, least: int, words: bool):
    """Numbers the runs of a part that occur ``least`` times or more. The row without a chunk lists them."""

    def answer(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        asked = [_unpack_sorted(k) for k in rows["keys"].to_pylist()]
        keys, at = np.unique(np.concatenate(asked), return_inverse=True)
        n = np.bincount(at, _join(rows, "counts"), len(keys)).astype(np.int64)
        frequent = n >= least
        number = np.where(frequent, (np.cumsum(frequent) - 1) * parts + part, -1)
        if number.max() >= 1 << (_WORD_BITS if words else 63 - _WORD_BITS):
            raise OverflowError("more frequent runs of words than a key can number")
        each = np.split(at, np.cumsum([len(k) for k in asked])[:-1])
        return pa.table({
            "chunk": pa.array([None, *rows["chunk"].to_pylist()], pa.int64()), "part": pa.array([part] * (len(each) + 1), pa.int64()),
            "numbers": pa.array([None, *[_pack_numbers(number[a]) for a in each]], pa.binary()),
            "seen": pa.array([None, *[_pack(n[a]) if words else None for a in each]], pa.binary()),
            "keys": pa.array([(keys[frequent] * np.uint64(_UNMIX)).view(np.int64), *[None] * len(each)], pa.list_(pa.int64())),
            "counts": pa.array([n[frequent], *[None] * len(each)], pa.list_(pa.int64())),
            "total": pa.array([n.sum(), *[None] * len(each)], pa.int64()),
            "distinct": pa.array([(n > 0).sum(), *[None] * len(each)], pa.int64())})

    return answer


def _frequent(answers: DataFrame, parts: int) -> DataFrame:
    """number, key and n of the runs that a round of answers has numbered."""
    return answers.where("chunk is null").select("part", F.posexplode(F.arrays_zip("keys", "counts")).alias("at", "run")).select(
        (F.col("at") * F.lit(parts).cast("long") + F.col("part")).alias("number"), F.col("run.keys").alias("key"),
        F.col("run.counts").alias("n"))


def _grow(above: DataFrame, runs: DataFrame, min_divergence: float) -> tuple[DataFrame, DataFrame]:
    """The runs one word longer than those ``above``, and the contexts among these that join the tree.

    Runs have number, key, n, suffix (number of the run without its first word), logp (of the last
    word after the others, by the longest context in the tree) and alone (of that word by itself).
    Contexts have number and backoff, the factor for words that they do not list.
    """
    split = runs.withColumns({"context": F.shiftright("key", _WORD_BITS), "word": F.col("key").bitwiseAND((1 << _WORD_BITS) - 1)})
    contexts = above.select(F.col("number").alias("context"), F.col("n").alias("context_n"), F.col("suffix").alias("after"))
    shorter = above.select(F.col("key").alias("shorter"), F.col("number").alias("suffix"), F.col("logp").alias("general"), "alone")
    listed = stored_tidily(split.join(contexts, "context").withColumn("shorter", F.shiftleft("after", _WORD_BITS) + F.col("word")).join(
        shorter, "shorter").select("number", "key", "n", "context", "suffix", "general", "alone",
                                   ((F.col("n") - _DISCOUNT) / F.col("context_n")).alias("own")), "word_runs")
    own, general = F.col("own"), F.col("general")
    sums = listed.groupBy("context").agg(
        (1 - F.sum(own)).alias("left"), (1 - F.sum(F.pow(F.lit(10.0), general))).alias("general_left"),
        F.sum(own * (F.log10(own) - general)).alias("divergence"))
    least = F.lit(1e-12)
    backoff = F.log10(F.greatest("left", least) / F.greatest("general_left", least))
    joining = stored_tidily(sums.withColumn("backoff", backoff).where(
        F.col("divergence") + F.col("left") * F.col("backoff") >= min_divergence).select("context", "backoff"), "word_contexts")
    logp = F.when(F.col("backoff").isNotNull(), F.log10(own)).otherwise(general)
    grown = listed.join(joining, "context", "left").select("number", "key", "n", "suffix", logp.alias("logp"), "alone")
    return stored_tidily(grown, "word_runs"), joining.withColumnRenamed("context", "number")


def _translate(parts: int, length: int):
    """Adds to each answer log10 of how much likelier its runs make their last word, and their backoff."""

    def translate(answers: pa.Table, values: pa.Table) -> pa.Table:
        order = np.argsort(values["number"].to_numpy())
        gain, backoff = (values[c].to_numpy()[order].astype(np.float32) for c in ("gain", "backoff"))
        numbers = [_unpack_numbers(x) for x in answers["numbers"].to_pylist()]
        at = [n[n >= 0] // parts for n in numbers]
        return pa.table({
            **{c: answers[c] for c in ("chunk", "part", "numbers", "seen")},
            "length": pa.array([length] * len(at), pa.int32()),
            "gains": pa.array([_pack(gain[a]) for a in at], pa.binary()),
            "backoffs": pa.array([_pack(backoff[a]) for a in at], pa.binary())})

    return translate


def _score(total: int, distinct: int):
    def spread(answers: pa.Table, column: str, numbers: np.ndarray) -> np.ndarray:
        values = np.zeros(len(numbers))
        values[numbers >= 0] = _join(answers, column, np.float32)
        return values

    def score(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, lengths = chunks.to_pylist()[0], _by_length(answers)
        numbers = [_join_numbers(a) for a in lengths]
        seen = _join(lengths[0], "seen")[_unpack(chunk["places"], np.int32)]
        gain = np.zeros(len(seen))
        for above, longer, here, number, (_, at, context) in zip(lengths, lengths[1:], numbers, numbers[1:], _runs(chunk, numbers)):
            after = context >= 0
            gain[after] += spread(above, "backoffs", here)[context[after]]
            listed = np.flatnonzero(at >= 0)
            listed = listed[number[at[listed]] >= 0]
            gain[listed] = spread(longer, "gains", number)[at[listed]]
        starts = np.cumsum([0, *chunk["sizes"][:-1]])
        add = lambda x: pa.array(np.add.reduceat(x, starts))
        return pa.table({
            "id": chunks["ids"].combine_chunks().flatten(), "version": pa.array(chunk["versions"], pa.int64()),
            "n_tokens": pa.array(chunk["sizes"], pa.int64()), "n_known": add((seen > 0).astype(np.int64)),
            "base": add(np.log10((seen + 1) / (total + distinct + 1))), "gain": add(gain)})

    return score


def score_texts(docs: DataFrame, train: str, id_col: str = "doc_id", text_col: str = "text", max_context: int = 2,
                min_count: int = 5, min_divergence: float = 0.01) -> DataFrame:
    """log10 probability of each text under a suffix tree learned from the rows where the column
    ``train`` is true.

    ``max_context`` is the largest number of words in a context. Contexts, their followers and
    the words they consist of occur ``min_count`` times or more each in the training texts,
    however large these are. ``min_divergence`` is in log10 units per word.

    Returns ``id_col``, n_tokens (words and the end), n_known (those seen in training),
    train_tokens, base_score (by the frequency of each word alone, with one added to all
    counts) and score. A null text is empty. Rows with equal id (null included) and text are one
    document and return one row, but each counts in training. Without training rows, all words
    are unknown. Other columns are ignored. Words are told apart by 64-bit hashes.
    """
    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), version(text).alias("version"), text.alias("text"),
                        F.coalesce(train, F.lit(False)).alias("train"))
    kind = docs.schema[id_col].dataType.simpleString()
    cut = texts.mapInArrow(_cut, f"ids array<{kind}>, versions array<long>, train array<boolean>, sizes array<long>, "
                                 "places binary, words binary")
    chunks = stored_tidily(cut.withColumn("chunk", F.monotonically_increasing_id()), "text_chunks")
    size = chunks.select(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).agg(F.sum("n")).first()[0] or 0
    parts = size // _PART + 1
    asked = "part long, chunk long, keys binary, counts binary"
    listing = f"{_ANSWER}, keys array<long>, counts array<long>, total long, distinct long"

    def answered(questions: DataFrame, words: bool = False) -> DataFrame:
        return stored_tidily(questions.groupBy("part").applyInArrow(_answer(parts, max(min_count, 1), words), listing), "run_numbers")

    bare = chunks.select("chunk", "train", "sizes", "places")
    rounds = [answered(chunks.select("chunk", "train", "sizes", "places", "words").mapInArrow(_ask_words(parts), asked), True)]
    total, distinct = rounds[0].agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    alone = F.log10((F.col("n") + 1) / F.lit(float(total + distinct + 1)))
    level = stored_tidily(_frequent(rounds[0], parts).select(
        "number", F.col("number").alias("key"), "n", F.lit(0).cast("long").alias("suffix"), alone.alias("logp"), alone.alias("alone")), "word_runs")

    valued = []
    for _ in range(max_context):
        replies = reduce(DataFrame.union, [r.where("chunk is not null").select("chunk", "part", "numbers", F.lit(i).alias("length"))
                                           for i, r in enumerate(rounds, 1)])
        rounds.append(answered(bare.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(_ask_runs(parts), asked)))
        longer, contexts = _grow(level, _frequent(rounds[-1], parts), min_divergence)
        valued.append(level.join(contexts, "number", "left"))
        level = longer
    valued.append(level.withColumn("backoff", F.lit(0.0)))

    translated = []
    for length, (answers, values) in enumerate(zip(rounds, valued), 1):
        values = values.select((F.col("number") % parts).alias("part"), "number", (F.col("logp") - F.col("alone")).alias("gain"),
                               F.coalesce("backoff", F.lit(0.0)).alias("backoff"))
        answers = answers.where("chunk is not null").select("chunk", "part", "numbers", "seen")
        translated.append(answers.groupBy("part").cogroup(values.groupBy("part")).applyInArrow(
            _translate(parts, length), f"{_ANSWER}, length int, gains binary, backoffs binary"))
    scored = chunks.select("chunk", "ids", "versions", "sizes", "places").groupBy("chunk").cogroup(
        reduce(DataFrame.union, translated).groupBy("chunk")).applyInArrow(
        _score(total, distinct), f"id {kind}, version long, n_tokens long, n_known long, base double, gain double")
    return scored.dropDuplicates(["id", "version"]).select(
        F.col("id").alias(id_col), "version", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), (F.col("base") + F.col("gain")).alias("score"))
