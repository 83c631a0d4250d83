"""Quality rules for documents, by counts and by divergence from a language.

Fixed rules count words, symbols, repeated lines and repeated runs of words.
Beyond them, a document's mix of character classes and of common words is
compared with that of its language: a text whose Jensen-Shannon distance is too
large isn't prose. Short texts stray by chance, so each comparison needs a
minimum length. The references are means over the corpus itself, in which every
document of a language weighs the same.
"""

from __future__ import annotations

import itertools
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urlferry.llm.columns import named
from urlferry.session import materialize, ship_package
from urlferry.tables import read_table

#: A document of fewer words fails, and so does one with a larger share of words in repeated runs, in percent.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
#: Classes of characters; the bytes that continue a character belong to none.
CLASSES = ("lower", "upper", "digit", "space", "mark", "symbol", "other")
#: Frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that it for was on are as with his they at be this have from by not "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les un du une que est pour qui dans par plus pas au sur "
    "el en y los se del las con no su para es al lo como").split()
#: Largest distance of a document's common words from its language, the words from which that bound holds,
#: and those from which the two are compared at all. A shorter text may stray further, with the root of its length.
WORD_DISTANCE, SURE_WORDS, COMPARED_WORDS = 0.32, 150, 100
#: The same for character classes, by characters.
CLASS_DISTANCE, SURE_CHARS, COMPARED_CHARS = 0.18, 800, 200

COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_chars long, "
          "class_shares array<double>, word_shares array<double>")


def _class_table() -> np.ndarray:
    """The class of every byte; ``len(CLASSES)`` for bytes that continue a character."""
    table = np.full(256, CLASSES.index("symbol"))
    for name, members in (("lower", string.ascii_lowercase), ("upper", string.ascii_uppercase), ("digit", string.digits),
                          ("space", string.whitespace), ("mark", ".,;:'\"!?()-")):
        table[list(members.encode())] = CLASSES.index(name)
    table[0x80:0xC0] = len(CLASSES)
    table[0xC0:] = CLASSES.index("other")
    return table


def repeated_words(words: np.ndarray, length: int = 3) -> int:
    """How many words, given as numbers from 0 on, lie in runs of ``length`` words that occur twice or more."""
    n = len(words) - length + 1
    if n < 2:
        return 0
    runs, most = words[:n], int(words.max()) + 1
    for i in range(1, length):  # numbers stay below n * most
        runs = np.unique(runs * most + words[i:n + i], return_inverse=True)[1]
    again = np.bincount(runs)[runs] > 1
    inside = np.zeros(len(words), dtype=bool)
    for i in range(length):
        inside[i:n + i] |= again
    return int(inside.sum())


def text_counts(text: Column) -> Column:
    """The counts of ``COUNTS`` for a text column; a null text is empty.

    ``word_shares`` has a share for each of the common words, as they stand or
    before a mark, then one for all other words.
    """
    kinds = _class_table()
    places = {(form + mark).encode(): i for i, w in enumerate(COMMON_WORDS)
              for form in (w, w.capitalize(), w.upper()) for mark in ("", *",.;:!?")}
    others = len(COMMON_WORDS)

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                text = text or b""
                words = text.split()
                numbers: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
                each = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
                at = np.array([places.get(w, others) for w in numbers], dtype=np.int64)
                common = np.bincount(at, weights=np.bincount(each, minlength=len(at)), minlength=others + 1)
                lines = [line for line in text.split(b"\n") if line.strip()]
                sizes = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
                classes = np.bincount(kinds, weights=sizes, minlength=len(CLASSES) + 1)[:-1].astype(int)
                rows.append((len(words), int(classes.sum() - classes[CLASSES.index("space")]), int(sizes[list(SYMBOLS)].sum()),
                             len(lines) - len(set(lines)), repeated_words(each), int(classes.sum()),
                             classes / max(1, classes.sum()), common / max(1, len(words))))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in COUNTS.split(", ")])

    return F.pandas_udf(count, COUNTS)(text.cast("binary"))


def divergence(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance of two lists of shares: 0 for equal ones, 1 for disjoint ones."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def references(rows: DataFrame) -> DataFrame:
    """The usual shares of each language: (of, usual_classes, usual_words)."""
    return rows.groupBy(F.col("language").alias("of")).agg(
        vector_to_array(Summarizer.mean(array_to_vector("class_shares"))).alias("usual_classes"),
        vector_to_array(Summarizer.mean(array_to_vector("word_shares"))).alias("usual_words"))


def _within(distance: str, most: float, size: str, sure: int) -> Column:
    bound = most * F.sqrt(F.greatest(F.lit(1.0), sure / F.col(size)))
    return F.coalesce(F.col(distance) <= bound, F.lit(True))


def compare(rows: DataFrame, usual: DataFrame) -> DataFrame:
    """Adds class_distance and word_distance from the references of each row's language, and ``prose``."""
    def distance(size: str, least: int, own: str, reference: str) -> Column:
        return F.when(F.col(size) >= least, divergence(F.col(own), F.col(reference)))

    return rows.join(usual, F.col("language").eqNullSafe(F.col("of")), "left").select(
        *rows.columns,
        distance("n_chars", COMPARED_CHARS, "class_shares", "usual_classes").alias("class_distance"),
        distance("n_words", COMPARED_WORDS, "word_shares", "usual_words").alias("word_distance"),
    ).withColumn("prose", _within("class_distance", CLASS_DISTANCE, "n_chars", SURE_CHARS)
                 & _within("word_distance", WORD_DISTANCE, "n_words", SURE_WORDS))


def judge_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                kept: list[Column] | None = None) -> DataFrame:
    """Per row of ``df``: its id, the counts, both distances, base_failed and kept.

    A document that fails the base rules isn't kept. The references of a
    language are means over its documents that pass them, taken a second time
    without those that are far from the first means; a null language is one of
    its own. A distance is null, and rules nothing out, where the text is too
    short for it or its language has no reference. Null and empty texts have no
    words and fail. Repeated rows stay repeated. Other columns of ``df`` are
    left out, except for ``kept``.
    """
    ship_package(df.sparkSession)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = materialize(
        df.select(*(kept or []), named(id_col).alias("id"), named(lang_col).alias("language"), text_counts(named(text_col)).alias("c"))
        .select("*", "c.*").drop("c").withColumn("base_failed", failed), "text-counts")
    passed = rows.where(~F.col("base_failed"))
    first = materialize(references(passed), "first-references")
    usual = materialize(references(compare(passed, first).where("prose").select(passed.columns)), "references")
    return compare(rows, usual).withColumn("kept", ~F.col("base_failed") & F.col("prose")).withColumnRenamed("id", id_col)


def keep_prose(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``df``, all columns, that :func:`judge_texts` keeps."""
    return judge_texts(df, id_col, text_col, lang_col, [F.struct("*").alias("row")]).where("kept").select("row.*")


def document_rules_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    judged = judge_texts(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "class_distance", "word_distance")
