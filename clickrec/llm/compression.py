"""Quality rules on how well a text compresses, with limits by text length.

Running text of a given length compresses into a narrow band. Copied phrases,
templates and padding fall below it; encoded or random data lies above it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of a text, one for each character as far as possible, and the lowest and highest share its compressed form may
# keep; between two lengths the limits are interpolated over the logarithm.
WHOLE_BANDS = ((256, 0.525, 0.85), (512, 0.500, 0.75), (1024, 0.460, 0.68), (2048, 0.440, 0.62),
               (4096, 0.420, 0.58), (8192, 0.405, 0.56), (16384, 0.395, 0.55),
               (65536, 0.350, 0.55), (1048576, 0.335, 0.55))
CHUNK_BYTES, CHUNK_BAND = 4096, (0.415, 0.60)
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"


def repeated_window_words(words: list, size: int = 3) -> int:
    """Words covered by windows of ``size`` words that occur at least twice."""
    windows = list(zip(*(words[k:] for k in range(size))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = np.zeros(len(words), bool)
    again = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    for k in range(size):
        covered[k:k + len(windows)] |= again
    return int(covered.sum())


def one_byte_a_letter(text: str, data: bytes) -> bytes:
    """Recode a text beyond ASCII so that its script does not change how it compresses.

    ``data`` is its UTF-8 form, which takes two bytes or more for most letters of the
    world. A text of over 256 different characters keeps that form.
    """
    if len(data) == len(text):
        return data
    letters = sorted(map(ord, set(text)))
    if len(letters) > 256:
        return data
    # Only the entries of letters in the text are ever touched, however high their codes.
    place = np.empty(letters[-1] + 1, np.uint8)
    place[letters] = np.arange(len(letters))
    return place[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)].tobytes()


def within_bands(data: bytes, compressor: zstandard.ZstdCompressor) -> bool:
    """Whether the whole text and each of its chunks compress as running text does.

    The last chunk covers the text's last bytes and may overlap the one before.
    """
    lengths, low, high = zip(*WHOLE_BANDS)
    at, scale = np.log(max(len(data), 1)), np.log(lengths)
    ratio = len(compressor.compress(data)) / max(len(data), 1)
    if not np.interp(at, scale, low) <= ratio <= np.interp(at, scale, high):
        return False
    last = len(data) - CHUNK_BYTES
    starts = [*range(0, last, CHUNK_BYTES), last] if last >= 0 else []
    return all(CHUNK_BAND[0] <= len(compressor.compress(data[k:k + CHUNK_BYTES])) / CHUNK_BYTES
               <= CHUNK_BAND[1] for k in starts)


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept)."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = repeated_window_words(words)
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, failed,
            not failed and within_bands(one_byte_a_letter(text, data), compressor))


def judge_compression(docs: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Measure every text and keep those that read and compress like prose.

    Returns one row per input row: the id, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in three-word windows found twice or more),
    ``base_failed`` (under 50 words, or over half of them repeated) and ``kept``,
    false if ``base_failed`` and otherwise whether the compression ratios of the
    whole text and of each 4 KiB chunk, up to its end, lie within their limits. Null and
    empty texts have no words and are not kept. Rows are judged one by one, so
    repeated rows, null ids and empty tables need no care.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = pa.schema([("id", pa.int64()), *((n, pa.int64()) for n in names),
                        ("base_failed", pa.bool_()), ("kept", pa.bool_())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = [measure(text.as_py(), compressor) for text in batch.column(1)]
            columns = list(zip(*rows)) or [[]] * (len(schema) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))],
                schema=schema)

    slim = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return slim.mapInArrow(read, "id long, " + ", ".join(f"{n} long" for n in names)
                           + ", base_failed boolean, kept boolean"
                           ).withColumnRenamed("id", id_column)
