"""Language identification by unigram piece models that sum over all segmentations.

Every language has a probability for each piece of one fixed public vocabulary.
A word's probability is the sum, over all ways to cut it into pieces, of the
product of the piece probabilities, which a forward pass computes in one sweep.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrec.llm.common import stored

# Python's word characters less digits and "_" are letters and numerals such as ² and Ⅷ.
LETTERS = re.compile(r"[^\W\d_]+")
NUMERALS = [c for c in map(chr, range(0x110000)) if c.isalnum() and not c.isalpha()]
# Sets of characters are searched fast as long as they lie in the first plane.
COMMON_NUMERALS = re.compile(f"[{''.join(c for c in NUMERALS if c <= '\uffff')}]")
RARE_NUMERALS = re.compile(f"[{''.join(c for c in NUMERALS if c > '\uffff')}]")
BEYOND_FIRST_PLANE = re.compile("[\U00010000-\U0010ffff]")
WORD_START = "▁"
# Longer words are scored in parts. A factor for each letter keeps the product of up to
# so many small probabilities within the range of a double.
LONGEST_PART = 48
PER_LETTER = 1e5
UNKNOWN = 1e-7
CACHED_WORDS = 500_000
# Parts of words that one numpy step works on.
STEP = 4096
KEY_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities: ``chances[i, k]`` belongs to the piece with key ``keys[i]``.

    The keys ascend. The last row stands for any letter that is no piece.
    """

    languages: tuple[str, ...]
    keys: np.ndarray
    chances: np.ndarray
    longest: int


def words_of(text: str) -> list[str]:
    """The runs of letters in a text, lower-case."""
    text = text.lower()
    if not text.isascii():
        text = COMMON_NUMERALS.sub(" ", text)
        if BEYOND_FIRST_PLANE.search(text):
            text = RARE_NUMERALS.sub(" ", text)
    return LETTERS.findall(text)


def piece_key(codes: np.ndarray) -> np.uint64:
    """A 64-bit key of a piece, given as code points."""
    key = np.zeros(1, np.uint64)
    for code in codes:
        key = key * KEY_FACTOR + np.uint64(code)
    return key[0]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def equally_long_parts(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words' parts as arrays of code points, one row a part, with the word of each row."""
    parts, owner = [], []
    for i, word in enumerate(words):
        marked = WORD_START + word
        for at in range(0, len(marked), LONGEST_PART):
            parts.append(marked[at:at + LONGEST_PART])
            owner.append(i)
    sizes, owner = np.array([len(p) for p in parts], int), np.array(owner, int)
    codes, begins = code_points("".join(parts)), np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        for at in range(0, len(same), STEP):
            rows = same[at:at + STEP]
            yield owner[rows], codes[begins[rows, None] + np.arange(size)]


def arcs(codes: np.ndarray, model: LanguageModel) -> list[tuple]:
    """Where pieces lie in equally long parts: (start, stop, rows, pieces), by start."""
    found, size = [], codes.shape[1]
    for start in range(size):
        key = np.zeros(len(codes), np.uint64)
        for stop in range(start + 1, min(size, start + model.longest) + 1):
            key = key * KEY_FACTOR + codes[:, stop - 1]
            piece = np.searchsorted(model.keys, key)
            known = np.append(model.keys, np.uint64(0))[piece] == key
            if stop == start + 1:
                found.append((start, stop, np.arange(len(codes)),
                              np.where(known, piece, len(model.keys))))
            elif known.any():
                rows = np.flatnonzero(known)
                found.append((start, stop, rows, piece[rows]))
    return found


def forward(found: list[tuple], shape: tuple[int, int], chances: np.ndarray) -> np.ndarray:
    """Probability of each part's first letters, summed over segmentations: (letters, row, language).

    A probability of n letters is multiplied by ``PER_LETTER`` to the n.
    """
    total = np.zeros((shape[1] + 1, shape[0], chances.shape[1]))
    total[0] = 1
    for start, stop, rows, piece in found:
        total[stop][rows] += total[start][rows] * (chances[piece] * PER_LETTER ** (stop - start))
    return total


def log_chances(words: list[str], model: LanguageModel) -> np.ndarray:
    """Log probability of every word in every language, summed over its segmentations."""
    result = np.zeros((len(words), len(model.languages)))
    for owner, codes in equally_long_parts(words):
        total = forward(arcs(codes, model), codes.shape, model.chances)
        np.add.at(result, owner, np.log(total[-1]) - codes.shape[1] * np.log(PER_LETTER))
    return result


def expected_pieces(words: list[str], counts: np.ndarray, k: int, model: LanguageModel) -> np.ndarray:
    """Expected uses of each piece over all segmentations of the counted words in language ``k``."""
    chances, uses = model.chances[:, k:k + 1], np.zeros(len(model.chances))
    for owner, codes in equally_long_parts(words):
        found = arcs(codes, model)
        before = forward(found, codes.shape, chances)[..., 0]
        after = np.zeros_like(before)
        after[-1] = counts[owner] / before[-1]
        for start, stop, rows, piece in reversed(found):
            after[start][rows] += after[stop][rows] * chances[piece, 0] * PER_LETTER ** (stop - start)
        for start, stop, rows, piece in found:
            scaled = chances[piece, 0] * PER_LETTER ** (stop - start)
            np.add.at(uses, piece, before[start][rows] * scaled * after[stop][rows])
    return uses


def vocabulary(path: str) -> list[str]:
    """The letter pieces of a sentencepiece model, lower-case."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if LETTERS.fullmatch(p.removeprefix(WORD_START) or "a")})


def fit_languages(labelled: DataFrame, vocabulary_path: str, text_column: str = "text",
                  language_column: str = "lang", id_column: str = "doc_id",
                  language_rows: int = 1250, rounds: int = 2) -> LanguageModel:
    """Estimate the piece probabilities from labelled texts by expectation maximisation.

    Uses about ``language_rows`` rows of each language, and all rows of a language
    that has fewer, so that rare languages are learned too; further rows hardly
    move the probabilities of so few parameters. A hash of id and text chooses, so
    that a large group of copies is sampled like other rows. The words are counted
    per language first, so a round visits each distinct word once. What reaches
    the driver is a number per language and piece.
    """
    known = labelled.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    turns = known.select(F.col(language_column).cast("string").alias("lang"),
                         F.col(text_column).alias("text"),
                         F.pmod(F.xxhash64(id_column, text_column), F.lit(1 << 30)).alias("turn"))
    # Rows that are equal in id and text share their turn and count as one.
    shares = turns.groupBy("lang").agg(
        (F.lit(language_rows) / F.approx_count_distinct("turn")).alias("share"))
    words = stored(turns.join(F.broadcast(shares), "lang")
                   .where(F.col("turn") < F.col("share") * (1 << 30))
                   .select("lang", F.explode(
                       F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
                   ).alias("word")).groupBy("lang", "word").count(), "language-words")
    # The words fit into one small file but take long to segment, so all tasks share them.
    spread = words.repartition(8, "lang", "word")
    languages = tuple(r[0] for r in words.select("lang").distinct().orderBy("lang").collect())
    pieces = vocabulary(vocabulary_path)
    keys = np.unique(np.array([piece_key(code_points(p)) for p in pieces], np.uint64))
    chances = np.full((len(keys) + 1, len(languages)), 1 / len(keys))
    chances[-1] = UNKNOWN
    model = LanguageModel(languages, keys, chances, max(map(len, pieces)))
    for _ in range(rounds):
        def count(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                table = batch.to_pandas()
                for lang, own in table.groupby("lang"):
                    uses = expected_pieces(own["word"].tolist(), own["count"].to_numpy(),
                                           languages.index(lang), model)
                    piece = np.flatnonzero(uses)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([languages.index(lang)] * len(piece), pa.int64()),
                         pa.array(piece), pa.array(uses[piece])], names=["lang", "piece", "uses"])

        totals = (spread.mapInArrow(count, "lang long, piece long, uses double")
                  .groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toPandas())
        uses = np.zeros_like(chances)
        uses[totals["piece"].to_numpy(int), totals["lang"].to_numpy(int)] = totals["uses"]
        uses[:-1] += 0.01
        chances = uses / uses.sum(axis=0)
        chances[-1] = UNKNOWN
        model = replace(model, chances=chances)
    return model


def identify_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: the id, ``lang_pred``, ``score`` (the posterior
    probability of that language under equal priors) and the input row as struct
    ``row``. Texts that are null or have no letter get ``und`` with score 0, and
    so does everything if the model was fitted on no rows. Repeated rows, null
    ids and empty tables are allowed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def new_index() -> defaultdict:
        index: defaultdict = defaultdict()
        index.default_factory = index.__len__
        return index

    @F.pandas_udf("lang_pred string, score double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        index, chances = new_index(), np.zeros((0, len(model.languages)))
        for texts in batches:
            words = [np.fromiter(map(index.__getitem__, words_of(text or "")), int)
                     for text in texts]
            fresh = list(index)[len(chances):]
            chances = np.concatenate([chances, log_chances(fresh, model)])
            best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
            for i, own in enumerate(words):
                if len(own) and len(model.languages):
                    total = chances[own].sum(axis=0)
                    best[i] = total.argmax()
                    score[i] = 1 / np.exp(total - total.max()).sum()
            yield pd.DataFrame({"lang_pred": names[best], "score": score})
            if len(index) >= CACHED_WORDS:
                index, chances = new_index(), chances[:0]

    # Else a filter on the language would be moved down and run the model once more.
    once = languages.asNondeterministic()
    return docs.select(
        F.col(id_column), once(text_column).alias("found"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    ).select(id_column, "found.lang_pred", "found.score", "row")


def fold(id_column: str, folds: int = 5) -> Column:
    """The fold of a row by its id, to hold documents out of training."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
