"""Helpers for classifiers that learn from a labels table and score texts."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlferry.llm.columns import named
from urlferry.session import materialize


#: What may stand around a word.
MARKS = string.punctuation + "«»“”„‘’¿¡…–—·"


def remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of an id's text, modulo ``divisor``: splits documents the same way on every run."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Up to ``most`` labelled texts (id, text, label), chosen by a hash of the id.

    Labels other than 0 and 1 are left out. The chosen labels are broadcast:
    ``most`` rows of an id and a number.
    """
    chosen = (
        labels.where(named(label_col).isin(0, 1) & named(id_col).isNotNull())
        .groupBy(named(id_col).alias("id")).agg(F.max(named(label_col)).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(most)
    )
    texts = docs.select(named(id_col).alias("id"), F.coalesce(named(text_col), F.lit("")).alias("text"))
    return materialize(texts.join(F.broadcast(chosen), "id"), "labelled-sample")


class TokenTable(dict):
    """Rows of numbers for tokens, each computed when its token first appears.

    Natural text repeats most of its tokens, so a look-up is cheap. The table
    starts anew when it is full, which bounds its memory.
    """

    SIZE = 1 << 17

    def __init__(self, width: int, describe: Callable[[list[str]], np.ndarray | list]) -> None:
        super().__init__()
        self.describe = describe
        self.rows = np.zeros((self.SIZE, width), dtype=np.float32)

    def places(self, tokens: list[str]) -> np.ndarray:
        """Places in ``rows`` of up to ``SIZE`` tokens, valid until the next call."""
        if len(self) + len(tokens) > self.SIZE:
            self.clear()
        if new := [t for t in set(tokens) if t not in self]:
            places = range(len(self), len(self) + len(new))
            self.rows[places.start:places.stop] = self.describe(new)
            self.update(zip(new, places))
        return np.fromiter(map(self.__getitem__, tokens), dtype=np.int64, count=len(tokens))
