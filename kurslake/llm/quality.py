"""Text quality from compression: which of two dictionaries makes a text smaller?

One zstandard dictionary is built from good labelled texts and one from bad ones. A text
is compressed with both, stretch by stretch, so that its end counts as much as its
beginning. The difference of the compressed sizes, divided by the text's size, is the
only feature; a logistic curve fitted on labelled texts that the dictionaries have not
seen turns it into the probability of good quality.

Empty and null texts have a difference of zero. Without labelled rows of both classes,
every score is the share of good labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from kurslake.llm.labelled import calibrate, labelled_sample, probability
from kurslake.llm.texts import text_blocks

STRETCH = 1024  # bytes compressed at a time
SNIPPET = 300  # bytes that one labelled text gives to a dictionary
DICTIONARY_BYTES = 300_000
LEVEL = 6


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    intercept: float


class SizeDifference:
    """Normalised compressed-size difference of a text under the two dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.compress = [
            zstandard.ZstdCompressor(
                level=LEVEL,
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_checksum=False,
                write_content_size=False,
            ).compress
            for content in (good, bad)
        ]

    def __call__(self, text: str | None) -> float:
        data = (text or "").encode()
        with_good, with_bad = self.compress
        difference = 0
        for at in range(0, len(data), STRETCH):
            stretch = data[at : at + STRETCH]
            difference += len(with_bad(stretch)) - len(with_good(stretch))
        return difference / max(1, len(data))


def dictionary(texts: list[str], seed: int = 7) -> bytes:
    """Snippets from random places of as many texts as fit."""
    rng = np.random.default_rng(seed)
    content = b""
    for text in texts:
        data = text.encode()
        start = int(rng.integers(0, max(1, len(data) - SNIPPET)))
        content += data[start : start + SNIPPET]
        if len(content) >= DICTIONARY_BYTES:
            break
    return content


def fit_quality(documents: DataFrame, labels: DataFrame, rows_per_class: int = 2000) -> QualityModel:
    """Dictionaries from one half of a bounded labelled sample, calibration from the other."""
    sample, share = labelled_sample(documents, labels, "quality", rows_per_class)
    learning = np.arange(len(sample)) % 2 == 0
    good, bad = (dictionary(sample.text[learning & (sample.label == label)].tolist()) for label in (1, 0))
    rest = sample[~learning]
    if min(len(good), len(bad)) < 8 or rest.label.nunique() < 2:
        return QualityModel(b"", b"", 0.0, float(np.log(max(share, 1e-3) / max(1 - share, 1e-3))))
    measure = SizeDifference(good, bad)
    values = np.array([measure(text) for text in rest.text])
    return QualityModel(good, bad, *calibrate(values, rest.label.to_numpy(), share))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and the probability of good quality for every row."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = SizeDifference(model.good, model.bad) if model.good else lambda text: 0.0
        for block in text_blocks(batches):
            values = np.array([measure(text) for text in block.column("text").to_pylist()])
            score = probability(model.slope * values + model.intercept)
            yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), pa.array(score)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
