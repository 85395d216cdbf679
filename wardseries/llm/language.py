"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed character sequences, as in
common fast text classifiers, and a softmax layer turns it into probabilities.
Both layers are trained by stochastic gradient descent on a bounded sample. They
are linear, so their product gives each bucket its scores, and a prediction is a
sum of table rows over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardseries.llm.spans import text_blocks
from wardseries.llm.storage import read_table

UNKNOWN = "und"
#: A class of texts in no language, which a single learned language is told from. It is never predicted.
CONTRAST = "\0"
BUCKET_BITS = 16
SUBWORD_BYTES = (2, 3, 4)
SAMPLE_PER_LANGUAGE = 2_000
#: Training sees at most this many stretches of so many characters of a text, spread evenly over it.
STRETCHES, STRETCH_CHARACTERS = 8, 1_000
#: Share of correctly recognised sample texts that the rejection threshold may cost.
REJECTED_SHARE = 0.001
# Everything in ASCII but letters counts as a gap between words.
_LETTERS = bytes(i if chr(i).isalpha() or i >= 0x80 else 0x20 for i in range(256))


def subword_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (buckets, row offsets): for each byte position one bucket per subword length.

    Subwords keep one gap before or after a word, none within; bucket 0 stands for
    positions without a subword.
    """
    for _, buf, offsets in text_blocks(pc.utf8_lower(column)):
        raw = buf.tobytes().translate(_LETTERS)
        buf = np.frombuffer(raw, np.uint8)
        size = int(offsets[-1])
        eights = np.ndarray(size, "<u8", raw, strides=(1,))
        gap = buf == 0x20
        left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
        buckets, inside = np.empty((size, len(SUBWORD_BYTES)), np.uint16), np.zeros(size, bool)
        for i, length in enumerate(SUBWORD_BYTES):
            part = (eights & np.uint64((1 << 8 * length) - 1)) * np.uint64(0x9E3779B97F4A7C15)
            if length > 2:
                inside |= gap[length - 2:size + length - 2]
            whole = (left >= length) & ~inside & ~(gap[:size] & gap[length - 1:size + length - 1])
            buckets[:, i] = np.where(whole, (part >> np.uint64(64 - BUCKET_BITS)) | np.uint64(1), 0)
        yield buckets, offsets


@dataclass(frozen=True)
class LanguageModel:
    """Scores of each bucket for each language; ``reject_below`` is the calibrated threshold on the score."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    reject_below: float = 0.0

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """A row of probabilities for each text; equal ones without any subword."""
        out = []
        for buckets, offsets in subword_buckets(column):
            sums = np.zeros((len(offsets) - 1, len(self.languages)))
            filled = np.flatnonzero(offsets[1:] > offsets[:-1])
            if len(filled):
                per_byte = self.scores[buckets[:, 0]]
                for i in range(1, buckets.shape[1]):
                    per_byte += self.scores[buckets[:, i]]
                sums[filled] = np.add.reduceat(per_byte, offsets[filled], axis=0, dtype=np.float64)
                counts = np.add.reduceat((buckets > 0).sum(1), offsets[filled])
                sums[filled] = sums[filled] / np.maximum(counts, 1)[:, None] + self.bias * (counts > 0)[:, None]
            out.append(softmax(sums))
        return np.concatenate(out) if out else np.empty((0, len(self.languages)))


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def train(texts: pa.Array, labels: list[str], dimensions: int = 16, steps: int = 40_000, rate: float = 0.1,
          seed: int = 0) -> LanguageModel:
    """Fit a model on labelled texts, a fifth of which only serve to calibrate it.

    Every step sees one window of random length from one text, so that short texts
    are learned too, and only these windows are held in memory. Afterwards a common factor on all scores is chosen that makes
    the probabilities fit the calibration texts.
    """
    languages = tuple(sorted(set(labels)))
    rng = np.random.default_rng(seed)
    answers = np.searchsorted(languages, labels)
    order = rng.permutation(len(labels))
    held, learned = order[::5], np.delete(order, np.s_[::5]) if len(order) > 5 else order
    turns = np.resize(learned, steps)
    repeats, windows = np.bincount(turns, minlength=len(labels)).tolist(), []
    for buckets, offsets in subword_buckets(texts):
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            own = []
            for _ in range(repeats[len(windows)]):
                length = int(min(end - begin, 20 * 50 ** rng.uniform()))
                start = int(rng.integers(begin, end - length + 1))
                own.append(buckets[start:start + length].copy())
            windows.append(own)
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions))
    weights, bias = np.zeros((dimensions, len(languages))), np.zeros(len(languages))
    for done, row in enumerate(turns.tolist()):
        used, counts = np.unique(windows[row].pop(), return_counts=True)
        used, counts = used[used > 0], counts[used > 0]
        if len(used):
            shares = counts / counts.sum()
            hidden = shares @ embeddings[used]
            error = softmax(hidden @ weights + bias)
            error[answers[row]] -= 1
            error *= rate * (1 - done / steps)
            back = weights @ error
            weights -= np.outer(hidden, error)
            bias -= error / 10
            embeddings[used] -= (shares / (shares @ shares))[:, None] * back  # moves their average by ``back``
    scores = embeddings @ weights
    scores[0] = 0
    model = LanguageModel(languages, scores.astype(np.float32), bias)
    truth = answers[held]
    raw = np.log(np.maximum(model.probabilities(texts.take(pa.array(held))), 1e-300))

    def loss(factor: float) -> float:
        return -np.log(np.maximum(softmax(raw * factor)[np.arange(len(held)), truth], 1e-12)).mean()

    factor = min((2.0 ** k for k in range(-4, 5)), key=loss)
    right = softmax(raw * factor)[np.arange(len(held)), truth][raw.argmax(1) == truth]
    threshold = float(np.quantile(right, REJECTED_SHARE)) if len(right) else 0.0
    return LanguageModel(languages, (scores * factor).astype(np.float32), bias * factor, threshold)


def with_contrast(texts: pa.Array, labels: list[str]) -> tuple[pa.Array, list[str]]:
    """Texts of a single language, and the same with each letter moved on by one, as a class of their own.

    A softmax over one language is always certain; this gives it something to tell it from.
    """
    moved = ["".join(chr(ord(c) + 1) if c.isalpha() else c for c in text.lower()) for text in texts.to_pylist()]
    return pa.concat_arrays([texts, pa.array(moved, texts.type)]), labels + [CONTRAST] * len(moved)


def fit_language_model(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Train on up to ``per_language`` different texts of each language, chosen by a hash of the text.

    Of longer texts only ``STRETCHES`` reach the Spark driver, which bounds its memory. Needs ``doc_id``, ``text`` and ``lang``; rows without text or lang are passed over. None without any.
    """
    usable = documents.where("lang is not null and text is not null and length(text) > 0")
    texts = usable.groupBy("lang", F.xxhash64("text").alias("place")).agg(F.min("doc_id").alias("doc_id"))
    # A common language is first cut down within 64 parts, so no task sorts all its texts.
    for group in (["lang", F.pmod("doc_id", F.lit(64))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("place", "doc_id"))
        texts = texts.withColumn("rank", rank).where(F.col("rank") <= per_language).drop("rank")
    chosen = texts.select("doc_id")
    step = (F.length("text") - STRETCH_CHARACTERS) / (STRETCHES - 1)
    stretches = F.transform(F.sequence(F.lit(0), F.lit(STRETCHES - 1)), lambda i: F.substr(
        "text", F.floor(i * step).cast("int") + 1, F.lit(STRETCH_CHARACTERS)))
    seen = F.when(F.length("text") > STRETCHES * STRETCH_CHARACTERS, F.array_join(stretches, " ")).otherwise(F.col("text"))
    sample = (usable.join(F.broadcast(chosen), "doc_id").select("doc_id", seen.alias("text"), "lang")
              .toArrow().sort_by("doc_id"))
    if not len(sample):
        return None
    texts, labels = sample["text"].combine_chunks(), sample["lang"].to_pylist()
    return train(*(with_contrast(texts, labels) if len(set(labels)) == 1 else (texts, labels)))


def _judged(text: pa.Array, model: LanguageModel | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Predicted language, score and acceptance of each text."""
    text = pc.fill_null(text, "")
    if model is None:
        return np.full(len(text), UNKNOWN, object), np.zeros(len(text)), np.zeros(len(text), bool)
    known = np.asarray(pc.match_substring_regex(text, r"\p{L}"))
    chances = model.probabilities(text)
    real = np.flatnonzero([language != CONTRAST for language in model.languages])
    score = np.where(known, chances[:, real].max(1, initial=0), 0.0)
    best = np.array(model.languages, object)[real[chances[:, real].argmax(1)]]
    return np.where(known, best, UNKNOWN), score, known & (score >= model.reject_below) & (score >= chances.max(1, initial=0))


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for each whole text.

    Null texts and texts without a letter are "und" with score 0, as is everything
    without a model. ``accepted`` is false for all "und" and below the model's threshold.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, score, accepted = _judged(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(score), pa.array(accepted)],
                                             ["doc_id", "lang_pred", "score", "accepted"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double, accepted boolean")


def accepted_documents(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents, with all their columns, whose language is recognised well enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_judged(batch["text"], model)[2]))

    return documents.mapInArrow(run, documents.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``documents``, learned from those outside the held-out third."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(documents, fit_language_model(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
