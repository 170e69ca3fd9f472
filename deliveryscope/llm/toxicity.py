"""Toxicity of documents, learned from labels of whole documents.

A document is a bag of sentences, and it is toxic when at least one sentence
is.  Every sentence gets a probability from its words; the document's score is
the noisy-or of them: one minus the chance that no sentence is toxic.  Fitting
that score to document labels teaches the model which sentences carry them, so
it can also point at the sentences to blame.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shipping import send_package
from .words import WordIndex, small_batches

FEATURE_BITS = 20
TRAINING_ROWS = 4_000
#: Part of the training rows that the rarer label gets at least, as far as it has rows.
RARE_SHARE = 0.1
#: Features seen in fewer training documents tell nothing about others.
FEWEST_DOCUMENTS = 5
WORDS_KEPT = 200_000
#: The training texts hold this many characters together, or one text more; they are read on one machine.
TRAINING_CHARACTERS = 20_000_000
#: Lengths of the word beginnings that are features of their own.
STEMS = (4, 5)
STEPS = 130
WEAKEST_HINT = 1.0


class SentenceReader:
    """Numbers the words of texts and finds where sentences begin."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.words, self.features, self.closes = WordIndex(), np.empty((0, 1 + len(STEMS)), np.int64), np.empty(0, bool)

    def read(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of all words, the first word of each sentence, and sentences of each text (one at least).

        Row ``n`` of ``features`` describes word number ``n``: itself in lower
        case, and its first letters, which inflected forms share.
        """
        parts = []
        for text in texts:
            words = text.split() or [""]
            parts.append(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)))
        fresh = self.words.take_fresh()
        if fresh:
            bare = [word.strip(string.punctuation).lower() for word in fresh]
            hashed = [[zlib.crc32(w.encode()), *(zlib.crc32(w[:n].encode(), n) for n in STEMS)] for w in bare]
            self.features = np.concatenate([self.features, np.array(hashed, np.int64) >> (32 - FEATURE_BITS)])
            self.closes = np.concatenate([self.closes, np.array([w.endswith((".", "!", "?")) for w in fresh], bool)])
        if not parts:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        words, last = np.concatenate(parts), np.cumsum([len(p) for p in parts])
        closes = self.closes[words]
        closes[last - 1] = True
        ends = np.flatnonzero(closes) + 1
        return words, np.concatenate([[0], ends[:-1]]), np.diff(np.searchsorted(ends, last, side="right"), prepend=0)


class ToxicityModel:
    """Weights of word features and an offset; their sum is the logit of a sentence."""

    def __init__(self, weights: np.ndarray, offset: float):
        self.weights, self.offset = weights, offset

    @classmethod
    def fit(cls, texts: Sequence[str], toxic: np.ndarray) -> ToxicityModel:
        """Maximum likelihood of the labels of whole texts under noisy-or, by Adam on all of them at once."""
        size = 1 << FEATURE_BITS
        if not len(toxic) or toxic.all() or not toxic.any():
            share = (toxic.sum() + 1) / (len(toxic) + 2)
            return cls(np.zeros(size), float(np.log(share / (1 - share))))
        reader = SentenceReader()
        words, starts, sentences = reader.read(texts)
        words = words.astype(np.int32)
        document = np.repeat(np.arange(len(toxic), dtype=np.int32), sentences)
        sentence = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(words)))
        holds = np.unique(document[sentence].astype(np.int64) * len(reader.words) + words)
        documents = np.bincount(reader.features[holds % len(reader.words)].ravel(), minlength=size)
        common = np.flatnonzero(documents >= FEWEST_DOCUMENTS)
        del holds, documents
        number = np.full(size, len(common), np.int32)  # rare features share a last place, which keeps the weight 0
        number[common] = np.arange(len(common))
        feature = number[reader.features]
        theta = np.zeros(len(common) + 2)
        theta[-1] = np.log(toxic.mean() / sentences.max())  # even the longest text starts out as harmless
        known = (feature < len(common)).any(axis=1)[words]
        word, sentence, first = words[known], sentence[known], np.cumsum(sentences) - sentences
        mean, spread = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, STEPS + 1):
            logit = np.bincount(sentence, theta[feature].sum(axis=1)[word], len(starts)) + theta[-1]
            burden = np.add.reduceat(np.logaddexp(0, logit), first)  # minus the log of the chance that no sentence is toxic
            pull = np.where(toxic, -1 / np.expm1(np.clip(burden, 1e-6, 500)), 1.0)
            slope = pull[document] * np.exp(logit - np.logaddexp(0, logit)) / len(toxic)
            of_word = np.bincount(word, slope[sentence], len(feature))
            gradient = np.append(np.bincount(feature.ravel(), np.repeat(of_word, feature.shape[1]), len(common) + 1), slope.sum())
            gradient[:-1] += 1e-5 * theta[:-1] + 5e-5
            gradient[-2] = 0
            mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
            theta -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
            theta[:-1] = np.maximum(theta[:-1], 0)  # harmless words don't make up for an insult
        weights = np.zeros(size)
        # weak hints would add up in a very long sentence
        weights[common] = np.where(theta[: len(common)] >= WEAKEST_HINT, theta[: len(common)], 0)
        return cls(weights, float(theta[-1]))


class ToxicityScorer:
    """Applies a model to batches of texts and remembers the logit of each word."""

    def __init__(self, model: ToxicityModel):
        self.model, self.reader, self.logit = model, SentenceReader(), np.empty(0)

    def score(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Score of each text; logits and first words of all sentences; sentences of each text."""
        if len(self.reader.words) > WORDS_KEPT:
            self.reader.forget()
            self.logit = np.empty(0)
        words, starts, sentences = self.reader.read([text or "" for text in texts])
        self.logit = np.concatenate([self.logit, self.model.weights[self.reader.features[len(self.logit) :]].sum(axis=1)])
        if not len(texts):
            return np.empty(0), np.empty(0), starts, sentences
        logits = np.add.reduceat(self.logit[words], starts) + self.model.offset
        return -np.expm1(-np.add.reduceat(np.logaddexp(0, logits), np.cumsum(sentences) - sentences)), logits, starts, sentences


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
                 training_rows: int = TRAINING_ROWS, training_characters: int = TRAINING_CHARACTERS) -> ToxicityModel:
    """Fit on documents with a label of 0 or 1.

    The sample is bounded: ``training_rows`` labelled rows at most, taken whole
    in the order of a hash of their ids until they hold
    ``training_characters``; texts of any length can be among them.  A
    rare label gets more than its share of them, and the offset makes up for it.
    Documents without a label, or with a null text, teach nothing.  Without
    labelled documents, or with only one kind of them, every sentence gets the
    same score.
    """
    known = labels.where(labels[label_column].isin(0, 1)).select(labels[id_column].alias("id"), labels[label_column].cast("long").alias("toxic"))
    found = {0: 0, 1: 0} | {row.toxic: row.n for row in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    rare = min(found, key=found.__getitem__)
    share = max(RARE_SHARE, found[rare] / max(1, sum(found.values())))
    taken = {rare: min(found[rare], round(training_rows * share))}
    taken[1 - rare] = min(found[1 - rare], training_rows - taken[rare])
    by_label = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(n) for label, n in taken.items()]
    chosen = by_label[0].union(by_label[1])
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).where("text is not null").join(chosen, "id")
    lengths = rows.select("id", "toxic", F.length("text").alias("n"), F.xxhash64("id").alias("place")).toPandas().sort_values(["place", "id", "toxic"])
    fits = lengths["n"].cumsum() - lengths["n"] < training_characters
    if not fits.all():
        last = lengths[fits].iloc[-1]
        rows = rows.where(F.struct(F.xxhash64("id"), "id") <= F.struct(F.lit(int(last["place"])), F.lit(last["id"].item()).cast(rows.schema["id"].dataType)))
        taken = {label: round(n * (lengths["toxic"][fits] == label).sum() / max(1, (lengths["toxic"] == label).sum())) for label, n in taken.items()}
    sample = rows.select("id", "toxic", "text").toArrow().sort_by([("id", "ascending"), ("toxic", "ascending")])
    model = ToxicityModel.fit(sample["text"].to_pylist(), sample["toxic"].to_numpy() == 1)
    if all(taken.values()):
        model.offset += float(np.log(taken[0] / found[0]) - np.log(taken[1] / found[1]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """Score every whole text: the id column, ``score`` (0 to 1), ``predicted`` (0 or 1) and ``offending``.

    ``offending`` lists the sentences to blame in a text that is predicted
    toxic: those that are toxic on their own, or else the worst one.  A null
    text is scored like an empty one: a single sentence without known words.
    Repeated rows give repeated results.
    """
    send_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    field = docs.schema[id_column]
    schema = T.StructType([field, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType()),
                           T.StructField("offending", T.ArrayType(T.StringType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(shared.value)
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            scores, logits, starts, sentences = scorer.score(texts)
            blamed: list[list[str]] = [[] for _ in texts]
            first = np.cumsum(sentences) - sentences
            for i in np.flatnonzero(scores >= threshold).tolist():
                own = slice(first[i], first[i] + sentences[i])
                words, cuts = (texts[i] or "").split(), [*(starts[own] - starts[first[i]]).tolist(), None]
                bar = min(0.0, logits[own].max())
                blamed[i] = [" ".join(words[cuts[k] : cuts[k + 1]]) for k in np.flatnonzero(logits[own] >= bar).tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32)),
                                              pa.array(blamed, pa.list_(pa.string()))], names=schema.names)

    return docs.select(docs[id_column], docs[text_column].alias("_text")).mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, *, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores below ``threshold``."""
    send_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(shared.value)
        for batch in small_batches(batches):
            yield batch.filter(pa.array(scorer.score(batch.column(at).to_pylist())[0] < threshold))

    return docs.mapInArrow(run, docs.schema)


def fold(id_column: Column, folds: int) -> Column:
    """The part of the data that an id belongs to: CRC-32 of its text, modulo ``folds``; -1 for null."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds, F.lit(-1))
