"""Exact counts of all words of a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.arrays import byte_set, text_blocks

# Texts counted at once before the counts are merged; larger blocks repeat fewer words.
_COUNTED_BYTES = 16 << 20


def word_counts(docs: DataFrame, part: Column, between: str) -> DataFrame:
    """How often each word of the texts occurs in each part of the corpus: ``part, word, uses``.

    ``part`` is a string that is never null. Words are runs of characters outside
    ``between``, all of them ASCII, with A-Z in lower case. Null texts have none.
    """
    outside = byte_set(between)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch.column("text"), _COUNTED_BYTES):
                block = block.lowered()
                words = block.words(outside)
                texts = block.word_texts(words).dictionary_encode()
                parts = batch.column("part")[rows].dictionary_encode()
                owner = np.repeat(parts.indices.to_numpy().astype(np.int64), np.diff(words.first))
                pairs, uses = np.unique(owner * len(texts.dictionary) + texts.indices.to_numpy(), return_counts=True)
                of_part, of_word = np.divmod(pairs, max(1, len(texts.dictionary)))
                yield pa.RecordBatch.from_arrays(
                    [parts.dictionary.take(pa.array(of_part)), texts.dictionary.take(pa.array(of_word)).cast(pa.string()), pa.array(uses)],
                    ["part", "word", "uses"],
                )

    counted = docs.select(part.alias("part"), "text").mapInArrow(count, "part string, word string, uses bigint")
    return counted.groupBy("part", "word").agg(F.sum("uses").alias("uses"))
