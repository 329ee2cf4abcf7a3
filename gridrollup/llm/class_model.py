"""Scores texts with a class-based bigram language model.

Every word belongs to a class.  A text's probability is, word by word, that of
the word's class after the class before it, times that of the word within its
class.  Classes come from exchange clustering: each word moves to the class in
which the classes' bigrams explain the corpus best.

The exchange starts with a table of bounded size: words that make up a stated
share of all tokens move one by one until none moves, the others together with
those that end alike.  Then every other word moves on its own, to the class that
explains best what stands beside it in all training documents.

For this, documents are coded: a task numbers the words of a chunk of texts, and
only a chunk's distinct words, with the classes beside them, meet those of the
other chunks, in buckets by the words' hash.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrollup.llm.common import staged

# A chunk ends with the document in which it reaches this many tokens.
CHUNK_TOKENS = 1 << 21
# Ends every text; words are never empty.
END = b""
ENDING_BYTES = 3
# Units of the exchange: 0 is the end of a text, 1 all words with a rare ending.
OTHER = 1


def _words(text: bytes | None) -> list[bytes]:
    """Words between space and tab to carriage return; both methods know ASCII only."""
    return (text or b"").lower().split()


@dataclass(frozen=True)
class Units:
    """What the exchange moves: frequent words, and the other words by their ending."""

    words: dict[bytes, int]  # the end of a text included
    endings: dict[bytes, int]

    @property
    def size(self) -> int:
        return OTHER + len(self.words) + len(self.endings)

    def of(self, words: list[bytes]) -> list[int]:
        return [self.words[w] if w in self.words else self.endings.get(w[-ENDING_BYTES:], OTHER) for w in words]


def _frequent_units(texts: DataFrame, share: float) -> Units:
    """Words of ``texts`` (text) that make up ``share`` of all tokens, and endings for which the other words do."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Counter[bytes]]:
        found: Counter[bytes] = Counter()
        size = 0
        for batch in batches:
            for text in batch.column(0):
                words = [*_words(text.as_py()), END]
                found.update(words)
                size += len(words)
                if size >= CHUNK_TOKENS:
                    yield found
                    found, size = Counter(), 0
        yield found

    def frequent_in_a_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in counts(batches):
            least = share * found.total()
            yield pa.RecordBatch.from_arrays([pa.array([w for w, n in found.items() if n >= least], pa.binary())], names=["word"])

    # A word with this share of all tokens has it in at least one chunk.
    candidates = {bytes(r.word) for r in texts.mapInArrow(frequent_in_a_chunk, "word binary").distinct().collect()}

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in counts(batches):
            rows: Counter[tuple[bytes | None, bytes]] = Counter()
            for word, n in found.items():
                rows[word if word in candidates else None, word[-ENDING_BYTES:]] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in rows], pa.binary()), pa.array([e for _, e in rows], pa.binary()),
                 pa.array(rows.values(), pa.int64())], names=["word", "ending", "n"])

    counted = staged(texts.mapInArrow(totals, "word binary, ending binary, n bigint").groupBy("word", "ending").agg(
        F.sum("n").alias("n")), "frequent-words")
    least = share * (counted.agg(F.sum("n")).first()[0] or 0)
    # At most 2 / share rows.
    kept = counted.where(F.col("ending") != F.lit(END)).groupBy(
        F.when(F.col("n") >= least, F.col("word")).alias("word"), "ending").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect()
    words = sorted(bytes(r.word) for r in kept if r.word is not None)
    endings = sorted(bytes(r.ending) for r in kept if r.word is None)
    return Units({END: 0} | {w: i for i, w in enumerate(words, 1 + OTHER)},
                 {e: i for i, e in enumerate(endings, 1 + OTHER + len(words))})


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 10) -> np.ndarray:
    """Class of every unit, from how often each follows each (``pairs[before, after]``).

    Unit 0 is alone in class 0.  Units start in turn in the other classes, the
    most frequent first; then each moves where the likelihood of the class
    bigrams is greatest.
    """
    def weight(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    size = len(pairs)
    order = np.argsort(-pairs[1:].sum(axis=1), kind="stable") + 1
    group = np.zeros(size, np.int64)
    group[order] = 1 + np.arange(size - 1) % (classes - 1)
    member = np.zeros((size, classes))
    member[np.arange(size), group] = 1
    after, before = pairs @ member, pairs.T @ member  # per unit: counts by neighbour class
    table = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for u in order.tolist():
            a, own = group[u], pairs[u, u]
            right, left = after[u].copy(), before[u].copy()
            table[a] -= right
            table[:, a] -= left
            table[a, a] += own
            right[a] -= own
            left[a] -= own
            rows, columns, diagonal = table.sum(axis=1), table.sum(axis=0), np.diag(table)
            old = weight(table)
            gain = ((weight(table + right) - old).sum(axis=1) + (weight(table + left[:, None]) - old).sum(axis=0)
                    - weight(diagonal + right) - weight(diagonal + left) + weight(diagonal) + weight(diagonal + right + left + own)
                    - weight(rows + right.sum() + own) + weight(rows) - weight(columns + left.sum() + own) + weight(columns))
            gain[0] = -np.inf
            b = int(gain.argmax())
            if gain[b] <= gain[a] + 1e-6:
                b = a
            table[b] += right
            table[:, b] += left
            table[b, b] += own
            if b != a:
                moved += 1
                group[u] = b
                for counts, side in ((after, pairs[:, u]), (before, pairs[u])):
                    counts[:, a] -= side
                    counts[:, b] += side
        if not moved:
            break
    return group


def _pair_counts(texts: DataFrame, size: int, numbers: Callable[[bytes | None], np.ndarray]) -> np.ndarray:
    """How often each number below ``size`` follows each in ``texts`` (one column), where ``numbers`` end with the end of a text, 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            stream = np.concatenate([[0], *(numbers(text.as_py()) for text in batch.column(0))]).astype(np.int64)
            total += np.bincount(stream[:-1] * size + stream[1:], minlength=size * size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["pair", "n"])

    # At most size * size rows, however many texts there are.
    found = texts.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(size, size)


@dataclass(frozen=True)
class ClassModel:
    """Probabilities as base-10 logarithms.

    All words never seen in training are one event, as in the unigram model;
    which class it would have is summed over.
    """

    group: np.ndarray         # unit -> class
    transition: np.ndarray    # class before, class -> log
    places: np.ndarray        # class -> tokens, words and 1 for an unseen word
    unseen: np.ndarray        # class before -> log
    tokens: int
    types: int

    @classmethod
    def fit(cls, pairs: np.ndarray, types: np.ndarray, classes: int) -> ClassModel:
        """``types`` holds the distinct words per unit."""
        return cls.of_classes(exchange_classes(pairs, classes), pairs, types, classes)

    @classmethod
    def of_classes(cls, group: np.ndarray, pairs: np.ndarray, types: np.ndarray, classes: int) -> ClassModel:
        """The model in which each unit has the class in ``group``."""
        member = np.zeros((len(pairs), classes))
        member[np.arange(len(pairs)), group] = 1
        table = member.T @ pairs @ member + 1
        transition = table / table.sum(axis=1, keepdims=True)
        places = member.T @ (pairs.sum(axis=0) + types) + 1
        return cls(group, np.log10(transition), places, np.log10(transition @ (1 / places)),
                   int(pairs.sum()), int(types.sum()))

    def best_class(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Per word, the class that explains it best, from how often each class stands ``before`` and ``after`` it."""
        logs = before @ self.transition + after @ self.transition.T - before.sum(axis=1, keepdims=True) * np.log10(self.places)
        logs[:, 0] = -np.inf
        return logs.argmax(axis=1)

    def score(self, codes: list[np.ndarray], unit: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: known tokens, unigram score and score, where word i is of ``unit[i]`` and occurs ``n[i]`` times in training."""
        return self.score_classes(*_class_streams(codes, self.group[unit], n))

    def score_classes(self, streams: list[np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same from what ``_class_streams`` gives."""
        stream = np.concatenate(streams).astype(np.int64)
        sizes = np.array([len(s) for s in streams])
        starts = np.cumsum(sizes) - sizes
        known = stream >= 0
        now = np.where(known, stream, ~stream)
        last = np.roll(now, 1)
        last[starts] = 0
        logs = np.where(known, self.transition[last, now] - np.log10(self.places)[now], self.unseen[last])
        return (np.add.reduceat(known.astype(np.int64), starts), counts - sizes * np.log10(self.tokens + self.types + 1),
                counts + np.add.reduceat(logs, starts))


def _class_streams(codes: list[np.ndarray], group: np.ndarray, n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Per text: its words' classes, inverted (``~``) for unseen words, and the sum of log10(n + 1)."""
    classes, logs = np.where(n > 0, group, ~group), np.log10(n + 1)
    return [classes[c] for c in codes], np.array([logs[c].sum() for c in codes])


def _packed(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on: zeros of small numbers compress well so."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _coded(docs: DataFrame, units: Units, group: np.ndarray, kind: np.dtype, buckets: int) -> DataFrame:
    """``docs`` (doc_id, held_out, text) as word numbers, and the words of each chunk.

    Rows without ``bucket`` are documents.  The others hold a chunk's words of a
    bucket: the words, their numbers in the chunk, their tokens in its training
    documents and, for words that are no units, the classes before and after
    each of these.
    """
    schema = pa.schema([("chunk", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("codes", pa.binary()),
                        ("bucket", pa.int64()), ("words", pa.binary()), ("n", pa.binary()), ("beside", pa.binary())])

    def rows(**columns: list) -> pa.RecordBatch:
        size = len(columns["chunk"])
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)

    def lexicon(chunk: int, numbers: dict[bytes, int], training: list[np.ndarray]) -> pa.RecordBatch:
        words, size = list(numbers), len(numbers)
        classes = group[units.of(words)].astype(kind)
        stream = np.concatenate([np.zeros(1, np.int32), *training])
        n = np.bincount(stream[1:], minlength=size).astype(np.int32)
        rare = np.fromiter((w not in units.words for w in words), bool, size)

        bucket = np.fromiter((crc32(w) % buckets for w in words), np.int64, size)
        order = np.argsort(bucket, kind="stable").astype(np.int32)
        place = np.empty(size, np.int32)
        place[order] = np.arange(size)
        at = np.flatnonzero(rare[stream])
        at = at[np.argsort(place[stream[at]], kind="stable")]
        beside = classes[np.stack([stream[at - 1], stream[at + 1]], axis=1)]
        ends = np.cumsum(np.append(0, (n * rare)[order]))

        starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        parts = list(zip(starts.tolist(), [*starts[1:].tolist(), size], strict=True))
        return rows(chunk=[chunk] * len(parts), bucket=bucket[order[starts]],
                    words=[b" ".join([words[i] for i in order[a:b].tolist()]) for a, b in parts],
                    codes=[_packed(order[a:b]) for a, b in parts], n=[_packed(n[order[a:b]]) for a, b in parts],
                    beside=[beside[ends[a]:ends[b]].tobytes() for a, b in parts])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        numbers: dict[bytes, int] = {END: 0}
        training: list[np.ndarray] = []
        size = 0
        for batch in batches:
            ids, held, coded, chunks = [], [], [], []
            for doc_id, out, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                words = _words(text.as_py())
                for word in dict.fromkeys(words):
                    numbers.setdefault(word, len(numbers))
                codes = np.fromiter(chain(map(numbers.__getitem__, words), (0,)), np.int32, len(words) + 1)
                ids.append(doc_id.as_py())
                held.append(out.as_py())
                coded.append(_packed(codes))
                chunks.append(chunk)
                if not held[-1]:
                    training.append(codes)
                size += len(codes)
                if size >= CHUNK_TOKENS:
                    yield lexicon(chunk, numbers, training)
                    chunk, numbers, training, size = chunk + 1, {END: 0}, [], 0
            if ids:
                yield rows(chunk=chunks, doc_id=ids, held_out=held, codes=coded)
        if size:
            yield lexicon(chunk, numbers, training)

    return docs.mapInArrow(code, "chunk bigint, doc_id bigint, held_out boolean, codes binary, "
                                 "bucket bigint, words binary, n binary, beside binary")


def _exchanged(lexicon: DataFrame, units: Units, model: ClassModel, kind: np.dtype) -> DataFrame:
    """For each row of ``lexicon`` (chunk, codes, bucket, words, n, beside) its words' best classes and their tokens in all chunks.

    One row of each bucket has ``types``, the bucket's distinct training words per class.
    """
    classes = len(model.places)

    def exchange(rows: pa.Table) -> pa.Table:
        split = [words.split(b" ") for words in rows["words"].to_pylist()]
        coded = pa.array(chain.from_iterable(split), pa.binary()).dictionary_encode()
        number, words = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        n = np.concatenate([_unpacked(part, np.int32) for part in rows["n"].to_pylist()])
        total = np.bincount(number, n).astype(np.int64)
        rare = np.fromiter((w not in units.words for w in words), bool, len(words))
        beside = np.frombuffer(b"".join(rows["beside"].to_pylist()), kind).reshape(-1, 2)
        of = np.repeat(number.astype(np.int64), n * rare[number]) * classes
        before, after = (np.bincount(of + side, minlength=len(words) * classes).reshape(-1, classes) for side in beside.T)
        best = np.where(rare & (total > 0), model.best_class(before, after), model.group[units.of(words)]).astype(kind)
        ends = np.cumsum([len(part) for part in split])[:-1]
        types = np.bincount(best[total > 0], minlength=classes)
        return pa.table({"of_chunk": rows["chunk"], "codes": rows["codes"],
                         "classes": pa.array([part.tobytes() for part in np.split(best[number], ends)], pa.binary()),
                         "totals": pa.array([_packed(part) for part in np.split(total[number], ends)], pa.binary()),
                         "types": pa.array([types, *[None] * len(ends)], pa.list_(pa.int64()))})

    return lexicon.groupBy("bucket").applyInArrow(
        exchange, "of_chunk bigint, codes binary, classes binary, totals binary, types array<bigint>")


def score_documents(docs: DataFrame, held_out: Column, classes: int = 64, share: float = 1 / 2000) -> DataFrame:
    """Score ``docs`` (doc_id, text) with a model of those that are not ``held_out``.

    Words are separated by space and tab to carriage return, A-Z count as a-z,
    and every text has an end, counted as a token.  Returns doc_id, held_out (a
    null counts as false), n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (unigrams, one added to each count) and score, the
    class model's log10 probability.  ``share`` is the least share of all
    tokens for a word or an ending to take part in the exchange that starts the
    classes; every other word is moved on its own after it.  A null text is
    empty, repeated rows count and are scored each, and an empty table gives no
    rows.
    """
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text"))
    training = rows.where("NOT held_out").select("text")
    units = _frequent_units(training, share)
    pairs = _pair_counts(training, units.size, lambda text: np.array([*units.of(_words(text)), 0]))
    start = ClassModel.fit(pairs, np.ones(units.size), classes)

    kind = np.min_scalar_type(-classes)
    buckets = 1 + int(pairs.sum()) // (CHUNK_TOKENS // 4)
    coded = staged(_coded(rows, units, start.group, kind, buckets), "coded-texts")
    lexicon = coded.where("bucket IS NOT NULL").select("chunk", "codes", "bucket", "words", "n", "beside")

    def classify(texts: pa.Table, words: pa.Table) -> pa.Table:
        places = np.concatenate([_unpacked(c, np.int32) for c in words["codes"].to_pylist()])
        group, total = np.empty(len(places), kind), np.empty(len(places), np.int64)
        group[places] = np.frombuffer(b"".join(words["classes"].to_pylist()), kind)
        total[places] = np.concatenate([_unpacked(t, np.int64) for t in words["totals"].to_pylist()])
        streams, counts = _class_streams([_unpacked(c, np.int32) for c in texts["codes"].to_pylist()], group, total)
        types = np.sum([np.zeros(classes, np.int64), *(t for t in words["types"].to_pylist() if t is not None)], axis=0)
        return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"],
                         "classes": pa.array([s.tobytes() for s in streams], pa.binary()), "counts": counts,
                         "types": pa.array([types, *[None] * (len(streams) - 1)], pa.list_(pa.int64()))})

    texts = coded.where("bucket IS NULL").select("chunk", "doc_id", "held_out", "codes")
    classified = staged(texts.groupBy("chunk").cogroup(_exchanged(lexicon, units, start, kind).groupBy("of_chunk")).applyInArrow(
        classify, "doc_id bigint, held_out boolean, classes binary, counts double, types array<bigint>"), "class-texts")

    types = np.zeros(classes)
    for r in classified.select(F.posexplode("types")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        types[r.pos] = r.n
    pairs = _pair_counts(classified.where("NOT held_out").select("classes"), classes, lambda text: np.frombuffer(text, kind))
    model = ClassModel.of_classes(np.arange(classes), pairs, types, classes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams = [np.frombuffer(c, kind) for c in batch["classes"].to_pylist()]
            if streams:
                known, unigram, logs = model.score_classes(streams, batch["counts"].to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["held_out"], pa.array(map(len, streams), pa.int64()), pa.array(known),
                     pa.array(np.full(len(streams), model.tokens)), pa.array(unigram), pa.array(logs)],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return classified.select("doc_id", "held_out", "classes", "counts").mapInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
