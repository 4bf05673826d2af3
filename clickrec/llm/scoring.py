"""Scores of whole texts by a self-attention model, beside an exact word-frequency baseline."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrec.llm.attention import BLOCK, AttentionModel, Subwords, blocks_of
from clickrec.llm.common import stored
from clickrec.llm.packing import byte_encoder

# A word with at least this share of all tokens is looked up in place, so at most
# 100,000 words are sent to the tasks; the others meet their counts in a shuffle.
COMMON_SHARE = 1e-5
BUCKET_WORDS = 2_000_000
FLUSH_WORDS = 1_000_000
BATCH_TOKENS = 16_384
STEP_TOKENS = 4096
LONGEST_PART = 1000
KEPT_WORDS = 500_000


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of every word in column ``text``: A-Z lower-cased, split at ASCII white space."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                names=["word", "n"])

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(_words(text.as_py()))
                if len(seen) >= FLUSH_WORDS:
                    yield table()
                    seen.clear()
        yield table()

    return (texts.select("text").mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class Lexicon:
    """The words a task has met, each cut into subwords and looked up once.

    A word is encoded with the space before it, in parts of at most ``LONGEST_PART``
    characters, as the encoder fails on very long runs of some characters. ``worth``
    holds what ``common`` says of a word and is nan for all others.
    """

    def __init__(self, encoder: tiktoken.Encoding, common: dict[bytes, float]) -> None:
        self.encoder, self.common = encoder, common
        self._forget()

    def _forget(self) -> None:
        self.places: defaultdict = defaultdict()
        self.places.default_factory = self.places.__len__
        self.n_words = self.n_ids = 0
        self.ids, self.sizes, self.starts = (np.zeros(1024, np.int64) for _ in range(3))
        self.worth, self.digests = np.zeros(1024), np.zeros(1024, np.uint64)

    def _add(self, name: str, at: int, new: np.ndarray | list) -> None:
        """Write into an array that doubles when full, so that adding stays cheap."""
        array = getattr(self, name)
        if at + len(new) > len(array):
            array = np.resize(array, 2 * (at + len(new)))
            setattr(self, name, array)
        array[at:at + len(new)] = new

    def encode(self, word: bytes) -> list[int]:
        text = " " + word.decode("utf-8", "replace")
        return [i for at in range(0, len(text), LONGEST_PART)
                for i in self.encoder.encode_ordinary(text[at:at + LONGEST_PART])]

    def read(self, text: list[bytes]) -> np.ndarray:
        """Places of the text's words, good until the next call."""
        if len(self.places) >= KEPT_WORDS:
            self._forget()
        found = np.fromiter(map(self.places.__getitem__, text), np.int64, len(text))
        fresh = list(islice(reversed(self.places), len(self.places) - self.n_words))[::-1]
        if fresh:
            ids = [self.encode(w) for w in fresh]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self._add("ids", self.n_ids, list(chain.from_iterable(ids)))
            self._add("sizes", self.n_words, sizes)
            self._add("starts", self.n_words, self.n_ids + np.cumsum(sizes) - sizes)
            self._add("worth", self.n_words, [self.common.get(w, np.nan) for w in fresh])
            self._add("digests", self.n_words, np.array(
                [xxhash.xxh64_intdigest(w) for w in fresh], np.uint64))
            self.n_words, self.n_ids = len(self.places), self.n_ids + int(sizes.sum())
        return found

    def subwords(self, places: np.ndarray) -> np.ndarray:
        """Subword ids of the words at ``places``, then the end token."""
        sizes = self.sizes[places]
        ends = np.cumsum(sizes)
        n_ids = int(ends[-1]) if len(ends) else 0
        at = np.arange(n_ids) + np.repeat(self.starts[places] - ends + sizes, sizes) if n_ids else []
        return np.append(self.ids[np.asarray(at, np.int64)], self.encoder.n_vocab)


def subword_counts(words: DataFrame, n_ends: int, ranks_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and counts of all subwords in the counted ``words`` (word, n), and of the end token."""
    n_ids = byte_encoder(ranks_path).n_vocab

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, seen = Lexicon(byte_encoder(ranks_path), {}), np.zeros(n_ids)
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for i in lexicon.encode(word):
                    seen[i] += n
        ids = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(seen[ids])], names=["id", "n"])

    counts = words.mapInArrow(count, "id long, n double").groupBy("id").agg(F.sum("n").alias("n")).collect()
    return (np.array([r["id"] for r in counts] + [n_ids], int),
            np.array([r["n"] for r in counts] + [n_ends], float))


def fit_attention(texts: DataFrame, subwords: Subwords, ranks_path: str,
                  copy_texts: int = 2000) -> AttentionModel:
    """Train the model on every distinct text, in an order given by a hash of the text.

    Each text is read once: about ``copy_texts`` of them train one model, then every
    further ``copy_texts`` train a copy of it in a task of their own, and the copies
    are averaged.
    """
    turn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    chosen = stored(texts.groupBy(F.xxhash64("text"), turn.alias("turn"))
                    .agg(F.first("text").alias("text")).select("turn", "text"), "training-texts")
    n_texts = max(chosen.count(), 1)
    model = AttentionModel(subwords)
    first = min(1.0, copy_texts / n_texts)
    n_copies = math.ceil((1 - first) * n_texts / copy_texts)

    def train(start: np.ndarray, rate: float):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            copy, lexicon = AttentionModel(subwords), Lexicon(byte_encoder(ranks_path), {})
            copy.load(start)

            def steps() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                group, size = [], 0
                for batch in batches:
                    for text in batch.column(1):
                        group.append(subwords.of[lexicon.subwords(lexicon.read(_words(text.as_py())))])
                        size += len(group[-1])
                        if size >= STEP_TOKENS:
                            yield from _training_steps(group)
                            group, size = [], 0
                if group:
                    yield from _training_steps(group)

            n_steps = copy.train(steps(), rate)
            yield pa.RecordBatch.from_arrays(
                [pa.array([n_steps], pa.int64()), pa.array([copy.flat().astype(np.float32).tobytes()])],
                names=["steps", "weights"])
        return run

    def average(table: pa.Table) -> pa.Table:
        steps = table["steps"].to_numpy()
        total = sum(n * np.frombuffer(w.as_py(), np.float32).astype(float)
                    for n, w in zip(steps, table["weights"]))
        mean = (total / max(steps.sum(), 1)).astype(np.float32)
        return pa.table({"steps": [steps.sum()], "weights": [mean.tobytes()]})

    kind = "steps long, weights binary"
    for part, n_tasks, rate in ((chosen.where(F.col("turn") < first), 1, 0.01),
                                (chosen.where(F.col("turn") >= first), n_copies, 0.003)):
        if n_tasks:
            # Sums meet in groups first, so the driver reads few rows however many copies there are.
            copies = (part.repartition(n_tasks).mapInArrow(train(model.flat(), rate), kind)
                      .where("steps > 0").withColumn("pool", F.spark_partition_id() % 16)
                      .groupBy("pool").applyInArrow(average, kind).toArrow())
            if len(copies):
                model.load(np.frombuffer(average(copies)["weights"][0].as_py(), np.float32))
    return model


def _training_steps(texts: list[np.ndarray], rows: int = STEP_TOKENS // BLOCK) -> Iterator[tuple]:
    """The texts in steps of bounded size; a step that begins inside a text starts afresh."""
    targets, begins, _ = blocks_of(texts)
    for at in range(0, len(targets), rows):
        fresh = begins[at:at + rows].copy()
        fresh[0] = True
        yield targets[at:at + rows], fresh


def score_texts(docs: DataFrame, learn_from: Column, ranks_path: str | None = None,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text by the attention model and by word frequencies.

    Both learn from all rows where ``learn_from`` holds, and from no others. A text's
    tokens are its words, A-Z lower-cased, and one end. Returns one row per input row: the
    id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word frequencies), ``score``
    (log10 probability under the model) and the input row without its text as
    struct ``row``. Null and empty texts consist of the end token. Repeated rows
    and null ids are scored each, and an empty table gives an empty result.
    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    slim = docs.select(F.col(text_column).alias("text"), F.struct(*others).alias("row"),
                       F.coalesce(learn_from, F.lit(False)).alias("learned"))
    learned = slim.where("learned")
    counts = stored(word_counts(learned), "word-counts")
    n_ends = learned.count()
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words")).first()
    n_train = (total["n"] or 0) + n_ends
    scale = math.log10(n_train + 0.5 * (total["words"] + (n_ends > 0) + 1))
    common = {bytes(r["word"]): math.log10(r["n"] + 0.5) for r in
              counts.where(F.col("n") >= max(COMMON_SHARE * n_train, 1)).collect()}
    subwords = Subwords(*subword_counts(counts, n_ends, ranks_path), byte_encoder(ranks_path).n_vocab + 1)
    model = fit_attention(learned, subwords, ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast((common, subwords, model))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, subwords, model = shared.value
        lexicon = Lexicon(byte_encoder(ranks_path), common)
        end = math.log10(n_ends + 0.5)
        for batch in batches:
            rows, rare, scores, waiting, size = [], [], [], [], 0
            for text in batch.column(0):
                words = lexicon.read(_words(text.as_py()))
                worth = lexicon.worth[words]
                is_rare = np.isnan(worth)
                rare.append(lexicon.digests[words[is_rare]].view(np.int64))
                rows.append((len(words) + 1, len(words) - int(is_rare.sum()) + (n_ends > 0),
                             float(worth[~is_rare].sum()) + end))
                waiting.append(lexicon.subwords(words))
                size += len(waiting[-1])
                if size >= BATCH_TOKENS:
                    scores.append(log10_scores(waiting, subwords, model))
                    waiting, size = [], 0
            if waiting:
                scores.append(log10_scores(waiting, subwords, model))
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array(columns[0], pa.int64()),
                 pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64()),
                 pa.array(np.concatenate(scores) if scores else [], pa.float64()),
                 pa.array(rare, pa.list_(pa.int64()))],
                names=["row", "learned", "n_tokens", "known", "base", "score", "rare"])

    kind = slim.schema["row"].dataType.simpleString()
    scored = stored(slim.mapInArrow(
        read, f"row {kind}, learned boolean, n_tokens long, known long, base double, "
        "score double, rare array<bigint>").withColumn("key", F.monotonically_increasing_id()),
        "scored-texts")
    rest = _rare_words(scored)
    return scored.join(rest, "key", "left").select(
        F.col(f"row.`{id_column}`").alias(id_column), "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * scale)
        .alias("base_score"), "score", "row")


def log10_scores(texts: list[np.ndarray], subwords: Subwords, model: AttentionModel) -> np.ndarray:
    """Log10 probability of each text, given as subword ids."""
    targets, begins, owner = blocks_of([subwords.of[ids] for ids in texts])
    chances = np.bincount(owner, model.log_chances(targets, begins).sum(axis=1), len(texts))
    return (chances + [subwords.within[ids].sum(dtype=float) for ids in texts]) / math.log(10)


def _rare_words(scored: DataFrame) -> DataFrame:
    """Sum log10(count + 0.5) over each row's rare words, and count those seen in training.

    Words are dealt by hash, packed as arrays, into buckets of bounded size. No
    word here is frequent, so none can fill a bucket. Each pack goes back to the
    batch of rows it came from, where the sums of a row meet.
    """
    n_buckets = 1 + (scored.agg(F.sum(F.size("rare"))).first()[0] or 0) // BUCKET_WORDS

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            word = batch.column(2).flatten().to_numpy().view(np.uint64)
            key = np.repeat(batch.column(0).to_numpy(), sizes)
            learned = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), sizes)
            bucket = word % np.uint64(n_buckets)
            first = int(key[0]) if len(key) else 0
            rows = [(b, first, word[own].tobytes(), key[own].tobytes(), learned[own].tobytes())
                    for b in range(n_buckets) if (own := np.flatnonzero(bucket == b)).size]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:2]),
                 *(pa.array(c, pa.binary()) for c in columns[2:])],
                names=["bucket", "batch", "word", "key", "learned"])

    def arrays(table: pa.Table, **kinds: type) -> list[np.ndarray]:
        return [np.frombuffer(b"".join(table[name].to_pylist()), kind)
                for name, kind in kinds.items()]

    def look_up(table: pa.Table) -> pa.Table:
        word, learned = arrays(table, word=np.uint64, learned=bool)
        distinct, place = np.unique(word, return_inverse=True)
        count = np.bincount(place, learned, len(distinct))[place]
        ends = np.cumsum([len(k) // 8 for k in table["key"].to_pylist()])[:-1]
        return pa.table({"batch": table["batch"], "key": table["key"],
                         "base": [x.tobytes() for x in np.split(np.log10(count + 0.5), ends)],
                         "known": [x.tobytes() for x in np.split(count > 0, ends)]})

    def sum_up(table: pa.Table) -> pa.Table:
        key, base, known = arrays(table, key=np.int64, base=float, known=bool)
        keys, owner = np.unique(key, return_inverse=True)
        return pa.table({"key": keys, "rare_base": np.bincount(owner, base),
                         "rare_known": np.bincount(owner, known).astype(np.int64)})

    return (scored.select("key", "learned", "rare")
            .mapInArrow(deal, "bucket long, batch long, word binary, key binary, learned binary")
            .groupBy("bucket").applyInArrow(
                look_up, "batch long, key binary, base binary, known binary")
            .groupBy("batch").applyInArrow(sum_up, "key long, rare_base double, rare_known long"))
