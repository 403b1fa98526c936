"""ASCII-aware word splitting on UTF-8 bytes, shared by the word-based operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word characters are digits, letters and everything outside ASCII; A-Z become a-z and every
# other ASCII character becomes a space.
WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)


def split_words(raw: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return raw.translate(WORD_BYTES).split()


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, with a null text as an empty one."""
    return docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def texts_as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and UTF-8 texts of Arrow batches of (id, text)."""
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0), batch.column(1).cast(pa.binary()).to_pylist()
