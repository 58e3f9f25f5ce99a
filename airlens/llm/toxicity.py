"""Toxicity scores by weak supervision.

Many cheap voters look at a text: lexicon voters (a built-in list of insults
and families of terms mined from labelled rows) and pattern voters (shouting,
chains of exclamation marks). A generative label model treats their votes as
noisy signs of a hidden class. The given labels calibrate it, as a first
estimate of how often each voter speaks in either class, but have no vote:
expectation-maximisation refines these accuracies from the votes alone. The
correlation of votes within a class tells which voters repeat each other, so
agreeing copies count once. The model's posterior labels train a linear
classifier on the presence of terms, which then scores every text; labels are
never an input of a score.

Terms are lower-case words and their beginnings of ``PREFIXES`` letters, so a
family of inflected or compound words counts as one term.

The model is fitted on at most ``SAMPLE`` labelled rows, picked by a hash of
their id; everything else reads all rows. Null and empty texts, and all texts
when no usable label exists, get the score of a text without any term. Rows
with null labels teach nothing; a document labelled twice counts as toxic if
any label says so.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.common import in_batches, materialise, read_documents, rows_of, texts_of
from airlens.sources.tables import read_table

INSULTS = frozenset("idiot moron stupid loser scum trash pathetic worthless disgusting clown".split())
PREFIXES = range(4, 9)
WORD_EDGES = ".,;:!?|\"'()[]{}%&*#$"
SAMPLE = 20_000
LEAST_DOCUMENTS = 3
LEAST_LOG_ODDS = 2.0
TERMS = 1500
VOTERS = 200
#: Votes that correlate this much within a class repeat each other.
COPIES = 0.7
FOLDS = 5
CACHED_WORDS = 300_000
PATTERNS = {"<shouting>": re.compile(r"(?:\b[^\W\d_a-z]{3,}\b\W+){4}"), "<exclaiming>": re.compile(r"!{2,}")}


def terms_of_word(word: str) -> tuple[str, ...]:
    """The word itself and the beginnings that stand for its family."""
    return (word, *(f"{word[:n]}*" for n in PREFIXES if n < len(word)))


def words_of(text: str) -> set[str]:
    return {w.strip(WORD_EDGES) for w in text.lower().split()}


@dataclass
class ToxicityModel:
    """Weights of terms; a text's score is the logistic of their sum and the bias."""

    bias: float = -3.0
    weights: dict[str, float] = field(default_factory=dict)

    def scorer(self):
        known: dict[str, tuple[str, ...]] = {}
        weights = self.weights

        def score(text: str) -> float:
            nonlocal known
            if len(known) > CACHED_WORDS:
                known = {}
            found: set[str] = set()
            for word in words_of(text):
                terms = known.get(word)
                if terms is None:
                    terms = known[word] = tuple(t for t in terms_of_word(word) if t in weights)
                found.update(terms)
            found.update(name for name, p in PATTERNS.items() if name in weights and p.search(text))
            total = self.bias + sum(weights[t] for t in sorted(found))
            return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return score


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from all learning, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> DataFrame:
    """``(toxic, text)`` of at most ``size`` labelled documents that are not held out."""
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
        .where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    return texts_of(docs).join(F.broadcast(chosen), "doc_id").select("toxic", "text")


def _document_counts(sample: DataFrame, among: Iterable[str] | None = None) -> dict[str, int]:
    """In how many texts of the sample each term stands; ``among`` limits the terms."""
    wanted = None if among is None else frozenset(among)
    schema = pa.schema([("term", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for _, text in rows_of(batches):
            terms = {t for w in words_of(text) for t in terms_of_word(w)}
            seen.update(terms if wanted is None else terms & wanted)
        return in_batches(iter(seen.items()), schema, 10_000)

    counts = sample.mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"]: r["n"] for r in counts.where(F.col("n") >= (LEAST_DOCUMENTS if among is None else 1)).collect()}


def mined_terms(sample: DataFrame) -> list[str]:
    """Terms far more frequent in toxic than in other texts, the most telling first."""
    toxic, clean = sample.where("toxic = 1"), sample.where("toxic != 1")
    in_toxic = _document_counts(toxic)
    in_clean = _document_counts(clean, in_toxic)
    n_toxic, n_clean = toxic.count(), clean.count()
    odds = {
        t: np.log((n + 0.5) / (n_toxic + 1)) - np.log((in_clean.get(t, 0) + 0.5) / (n_clean + 1))
        for t, n in in_toxic.items()
    }
    telling = [t for t in odds if odds[t] >= LEAST_LOG_ODDS]
    return sorted(telling, key=lambda t: (-odds[t] * np.sqrt(in_toxic[t]), t))[:TERMS]


@dataclass
class LabelModel:
    """How often each voter speaks in the hidden class and outside it, and what a row's votes then say."""

    in_class: np.ndarray
    outside: np.ndarray
    posterior: np.ndarray


def fit_label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 6) -> LabelModel:
    """Estimate voters and posteriors from 0/1 ``votes``; ``labels`` only calibrate the first round."""
    belief = labels.astype(float)
    for _ in range(rounds):
        share = np.clip(belief.mean(), 1e-3, 0.5)
        in_class = np.clip((belief @ votes + 0.05) / (belief.sum() + 0.5), 1e-4, 0.999)
        outside = np.clip(((1 - belief) @ votes + 0.02) / ((1 - belief).sum() + 1), 1e-4, 0.999)
        apart_1, apart_0 = votes - in_class, votes - outside
        within = (apart_1.T * belief) @ apart_1 + (apart_0.T * (1 - belief)) @ apart_0
        spread = np.sqrt(np.diag(within) + 1e-9)
        weight = 1 / np.maximum((within >= COPIES * np.outer(spread, spread)).sum(axis=1), 1)
        spoken, silent = np.log(in_class / outside), np.log((1 - in_class) / (1 - outside))
        total = votes @ (weight * (spoken - silent)) + weight @ silent + np.log(share / (1 - share))
        belief = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return LabelModel(in_class, outside, belief)


def fit_linear(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, width: int, steps: int = 400) -> np.ndarray:
    """Logistic weights (the bias last) for sparse 0/1 features and soft targets."""
    n = len(target)
    rows, columns = np.r_[rows, np.arange(n)], np.r_[columns, np.full(n, width)]
    weights, speed = np.zeros(width + 1), np.zeros(width + 1)
    squares = np.full(width + 1, 1e-8)
    for step in range(1, steps + 1):
        total = np.bincount(rows, weights[columns], n)
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - target
        slope = np.bincount(columns, error[rows], width + 1) / n
        slope[:-1] += 1e-5 * weights[:-1]
        speed = 0.9 * speed + 0.1 * slope
        squares = 0.99 * squares + 0.01 * slope**2
        weights -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(squares / (1 - 0.99**step)) + 1e-8)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE) -> ToxicityModel:
    """Learn the scoring model from labelled documents that are not held out."""
    sample = materialise(labelled_sample(docs, labels, sample_size))
    terms = list(dict.fromkeys([*mined_terms(sample), *sorted(INSULTS), *PATTERNS]))
    place = {t: i for i, t in enumerate(terms)}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("toxic", pa.int64()), ("terms", pa.list_(pa.int32()))])

        def found(text: str) -> list[int]:
            own = {t for w in words_of(text) for t in terms_of_word(w)} & place.keys()
            return sorted(place[t] for t in own | {n for n, p in PATTERNS.items() if p.search(text)})

        return in_batches(((toxic, found(text)) for toxic, text in rows_of(batches)), schema)

    seen: pd.DataFrame = sample.mapInArrow(present, "toxic long, terms array<int>").toPandas()
    if seen.empty or seen["toxic"].nunique() < 2:
        return ToxicityModel()
    toxic = (seen["toxic"] == 1).to_numpy()
    rows = np.repeat(np.arange(len(seen)), seen["terms"].map(len))
    columns = np.concatenate([np.asarray(t, np.int64) for t in seen["terms"]])

    order = np.argsort(columns, kind="stable")
    present_terms, firsts = np.unique(columns[order], return_index=True)
    families: dict[bytes, int] = {}  # terms that stand in the same texts are one voter
    for term, own in zip(present_terms.tolist(), np.split(rows[order], firsts[1:])):
        families.setdefault(own.tobytes(), term)
    chosen = dict.fromkeys([*sorted(families.values())[:VOTERS], *(place[p] for p in PATTERNS)])
    voter = np.full(len(terms), -1)
    voter[list(chosen)] = np.arange(len(chosen))
    votes = np.zeros((len(seen), len(chosen) + 1))
    speaking = voter[columns] >= 0
    votes[rows[speaking], voter[columns[speaking]]] = 1
    votes[rows[np.isin(columns, [place[t] for t in INSULTS])], -1] = 1
    target = fit_label_model(votes, toxic).posterior

    weights = fit_linear(rows, columns, target, len(terms))
    return ToxicityModel(float(weights[-1]), {t: float(w) for t, w in zip(terms, weights) if abs(w) > 1e-3})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row's whole text."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_text = model.scorer()
        return in_batches(((key, score_text(text)) for key, text in rows_of(batches)), schema)

    return texts_of(docs).mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows of ``docs`` that score below one half, with all their columns."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_text = model.scorer()
        for batch in batches:
            clean = [score_text(t.as_py() or "") < 0.5 for t in batch.column(at)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and predicted class of every document; a fifth of the ids is kept from learning."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
