"""Packing tokenised documents into fixed-length training sequences by large-item matching.

Lengths are whole numbers up to the sequence length, so the counts per length
describe the whole packing problem in one small table, whatever the number of
documents. The packing is planned on that table; documents then find their
place by their rank among the pieces of equal length.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrec.llm.common import running_total, stored

# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# tiktoken fails on much longer white space.
LONG_SPACE = 10_000
LONG_SPACES = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


def byte_encoder(ranks_path: str) -> tiktoken.Encoding:
    """The public byte-level BPE vocabulary; no text is read as a special token."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def text_encoder(ranks_path: str) -> Callable[[str], list[int]]:
    """Encode texts as the vocabulary's definition, the JSON file beside the rank file, says.

    tiktoken gives the same ids faster, but it does not know the definition's added
    tokens and fails on very long white space. The tokenizers library reads texts
    that hold either.
    """
    definition = os.path.splitext(ranks_path)[0] + ".json"
    with open(definition, encoding="utf-8") as file:
        added = [token["content"] for token in json.load(file)["added_tokens"]]
    fast = byte_encoder(ranks_path)

    @cache
    def exact() -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_file(definition)

    def encode(text: str) -> list[int]:
        if (any(token in text for token in added)
                or len(text) >= LONG_SPACE and LONG_SPACES.search(text)):
            return exact().encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2,
                 id_column: str = "doc_id", text_column: str = "text",
                 keep_ids: bool = False) -> DataFrame:
    """Tokenise documents and cut those above ``capacity`` tokens.

    A document's ids are those of its text and ``end_id``. All its pieces are
    full but the first, which takes what is left over. Returns (id, piece,
    start, length, ids_crc32) and, with ``keep_ids``, the ids themselves.
    """
    fields = [("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
              ("length", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int32()))] * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(ranks_path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(encode(text.as_py() or "") + [end_id], "<u4")
                stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    part = ids[start:stop]
                    rows.append((doc, piece, start, stop - start, zlib.crc32(part.tobytes()))
                                + (part.astype(np.int32),) * keep_ids)
                    start = stop
            columns = list(zip(*rows)) or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    slim = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return slim.mapInArrow(cut, "id long, piece int, start long, length long, ids_crc32 long"
                           + ", ids array<int>" * keep_ids)


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Pack ``counts`` pieces per length into few sequences of ``capacity``.

    Lengths above a third of the capacity come at most in twos: from the
    longest down, each is matched with the longest partner that fits. Shorter
    pieces, again from the longest, go where they leave the least room, and
    open new sequences only when no room is left. Whole groups of equal pieces
    are placed at once. Returns runs (length, first rank, first sequence,
    offset): piece rank r of that length lies in sequence
    first sequence + r - first rank.
    """
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    runs, rooms, gaps, opened = [], {}, [], 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        runs.append((length, used[length], sequence, offset))
        used[length] += count
        left[length] -= count

    def add_room(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if gap not in rooms:
                rooms[gap] = []
                insort(gaps, gap)
            rooms[gap].append((sequence, count))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        fit = len(large)
        while fit and (large[fit - 1] + length > capacity
                       or left[large[fit - 1]] < 1 + (large[fit - 1] == length)):
            fit -= 1
        partner = large[fit - 1] if fit else 0
        count = (left[length] // 2 if partner == length
                 else min(left[length], left[partner]) if partner else left[length])
        place(length, count, opened, 0)
        if partner:
            place(partner, count, opened, length)
        add_room(capacity - length - partner, opened, count)
        opened += count
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                fresh = -(-left[length] // (capacity // length))
                add_room(capacity, opened, fresh)
                opened += fresh
                continue
            gap = gaps[at]
            sequence, free = rooms[gap].pop()
            count = min(free, left[length])
            place(length, count, sequence, capacity - gap)
            if free > count:
                rooms[gap].append((sequence + count, free - count))
            if not rooms[gap]:
                del rooms[gap], gaps[at]
            add_room(gap - length, sequence, count)
    return runs


def pack_documents(docs: DataFrame, ranks_path: str | None = None, capacity: int = 1024,
                   end_id: int = 2, id_column: str = "doc_id", text_column: str = "text",
                   keep_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the method finds.

    Returns one row per piece: the id, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of the little-endian 32-bit ids),
    ``sequence_id``, ``offset`` (place in the sequence, without gaps) and, with
    ``keep_ids``, ``ids``. Null and empty texts give one piece holding the end
    token; repeated rows are packed each; null ids are kept; an empty table gives
    an empty result. ``ranks_path`` is the vocabulary's rank file, with its JSON
    definition beside it, and defaults to ``byte_bpe_50k.tiktoken`` in the folder
    named by TOKENIZER_DIR.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stored(token_pieces(docs, ranks_path, capacity, end_id, id_column, text_column,
                                 keep_ids).withColumn(
        "turn", F.xxhash64("id", "piece", "ids_crc32")), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pd.DataFrame(sorted(plan_packing(counts, capacity)),
                        columns=["length", "rank", "sequence", "offset"], dtype="int64")
    keys = (plan["length"].to_numpy() << 48) + plan["rank"].to_numpy()
    first, sequence = plan["rank"].to_numpy(), plan["sequence"].to_numpy()
    offset = plan["offset"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def find_place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + rank.to_numpy() - first[run],
                             "offset": offset[run]})

    ranked = running_total(pieces, "length", "turn", ["id", "piece", "ids_crc32"], F.lit(1), 6)
    placed = ranked.withColumn("at", find_place("length", F.col("up_to") - 1))
    return placed.select(F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32",
                         "at.sequence_id", "at.offset", *["ids"] * keep_ids)
