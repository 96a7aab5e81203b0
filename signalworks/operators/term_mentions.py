"""How often texts mention the terms of a table, found in one pass however many terms there are.

An Aho-Corasick automaton over a lot of terms goes to every task and reads each
text once. Terms and texts are compared as words: lower case, with one space
between them, so a term never matches inside a longer word.
"""

from __future__ import annotations

from collections import Counter

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.operators.text_features import word_tokens

#: Characters of the terms that are searched in one pass; a longer table takes several.
CHARACTERS_PER_LOT = 5_000_000


def as_words(text: Column) -> Column:
    """The words of a text with a space before and behind each."""
    return F.concat(F.lit(" "), F.concat_ws(" ", word_tokens(text)), F.lit(" "))


def term_lots(terms: DataFrame, characters: int):
    """Distinct terms in lots of at most ``characters``, one lot at a time."""
    lot, size = [], 0
    for row in terms.select(as_words(F.col("term")).alias("words")).where("length(words) > 2").distinct().toLocalIterator():
        if lot and size + len(row.words) > characters:
            yield lot
            lot, size = [], 0
        lot.append(row.words)
        size += len(row.words)
    if lot:
        yield lot


def term_mentions(spark: SparkSession, texts: DataFrame, terms: DataFrame, characters: int = CHARACTERS_PER_LOT) -> DataFrame:
    """``id``, ``term`` (as words) and ``mentions`` for every text of ``id, text`` rows that mentions a ``term``.

    Mentions may overlap. Null texts mention nothing, and terms that are null or
    have no word of two letters are ignored. Rows that repeat an ``id`` each have their own mentions.
    """
    words = texts.select(F.col("id").cast("long"), as_words(F.col("text")).alias("words")).where("words IS NOT NULL")
    found = spark.createDataFrame([], "id long, term string, mentions long")
    for lot in term_lots(terms, characters):
        shared = spark.sparkContext.broadcast(lot)

        def find(batches, shared=shared):
            automaton = ahocorasick.Automaton()
            for term in shared.value:
                automaton.add_word(term, term)
            automaton.make_automaton()
            for batch in batches:
                rows = []
                for text_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    counts = Counter(term for _, term in automaton.iter(text))
                    rows += [(text_id, term[1:-1], count) for term, count in counts.items()]
                if rows:
                    ids, names, counts = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(names), pa.array(counts, pa.int64())], ["id", "term", "mentions"])

        found = found.unionByName(words.mapInArrow(find, "id long, term string, mentions long"))
    return found
