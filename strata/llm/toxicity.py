"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become plain letters.  An Aho-Corasick automaton
then finds all lexicon entries in one pass over the text.  Their weights,
without entries inside an exception phrase, are summed, normalised by the length of the
text and turned into a probability.

Lexicon, weights, exceptions and the final curve are learned from a bounded
sample of labelled documents; everything else reads all documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import ScratchTables

#: Most labelled documents of each class that the lexicon is learned from.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 2500

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = str.maketrans({
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i"})
#: Digits and signs written for letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

#: A stand-in has a letter behind it, at most a few others between.
_STAND_IN = re.compile(r"[013457@$](?=[013457@$]{0,3}[^\W\d_])")
_WORD = re.compile(r"[^\W\d_]+")

#: Lengths of word beginnings that may be lexicon entries, beside whole words.
PREFIX_CHARS = range(4, 9)
#: Documents of the sample that must hold an entry, and its least log-odds.
MIN_SUPPORT, MIN_WEIGHT = 3, 4.0
#: Entries considered for the lexicon, those that mark toxic texts best; bounds the memory of learning.
CANDIDATE_ENTRIES = 4000
#: Entries that each toxic document of the sample should be found by.
COVER = 3


def fold(text: str) -> str:
    """``text`` in lower case with disguised letters made plain."""
    if not text.isascii() and not unicodedata.is_normalized("NFKC", text):
        text = unicodedata.normalize("NFKC", text)
    text = text.lower()
    if not text.isascii():
        text = text.translate(LOOK_ALIKES)
    return _STAND_IN.sub(lambda m: STAND_INS[m[0]], text)


def entries_of(word: str) -> list[str]:
    """Lexicon entries a word can match: itself, and its beginnings marked by ``*``."""
    return [word, *(word[:n] + "*" for n in PREFIX_CHARS if n <= len(word))]


def phrases_at(folded: str, first: int) -> list[str]:
    """The word that begins at ``first`` with the word after it, and with the one before it."""
    after = _WORD.findall(folded[first:first + 200])[:2]
    before = _WORD.findall(folded[max(0, first - 100):first])[-1:]
    return [" ".join(after)] * (len(after) == 2) + [" ".join(before + after[:1])] * len(before)


@dataclass
class ToxicityModel:
    """Lexicon entries with weights, two-word exception phrases, and the curve's level and slope."""

    lexicon: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    level: float = -3.0
    slope: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.lexicon.items():
            text = entry.removesuffix("*")
            whole = found.get(text, (text, None, None))
            found.add_word(text, (text, weight, whole[2]) if text != entry else (text, whole[1], weight))
        found.make_automaton()
        return found

    def hits(self, folded: str, automaton: ahocorasick.Automaton) -> Iterator[tuple[int, float]]:
        """Where in a folded text words match an entry, and the entry's weight."""
        for last, (entry, prefix, whole) in automaton.iter(folded) if len(automaton) else ():
            first, end = last - len(entry) + 1, last + 1
            if first and folded[first - 1].isalpha():
                continue
            ends = end == len(folded) or not folded[end].isalpha()
            weight = whole if ends and whole is not None else prefix
            if weight is not None:
                yield first, weight

    def signal(self, text: str, automaton: ahocorasick.Automaton) -> float:
        """Summed weight of the entries in a text against its length."""
        folded = fold(text)
        total = sum(weight for first, weight in self.hits(folded, automaton)
                    if not self.exceptions or self.exceptions.isdisjoint(phrases_at(folded, first)))
        return total / math.log2(8 + len(folded) / 6)

    def score(self, signal: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.level + self.slope * signal))))


def entries_in(folded: str) -> set[str]:
    return {e for word in set(_WORD.findall(folded)) for e in entries_of(word)}


def choose_lexicon(toxic: list[str], clean: list[str]) -> dict[str, float]:
    """Entries that mark the toxic ones of some folded texts, fewest first.

    Each step takes the entry that finds most toxic texts not yet found
    ``COVER`` times, so chance words of a few copied texts add nothing."""
    counts = Counter(e for text in toxic for e in entries_in(text))
    counts = {e: n for e, n in counts.items() if n >= MIN_SUPPORT}
    others = Counter(e for text in clean for e in entries_in(text) if e in counts)
    weight = {e: math.log((n + 0.5) / (len(toxic) + 1)) - math.log((others[e] + 0.5) / (len(clean) + 1))
              for e, n in counts.items()}
    able = sorted((e for e, w in weight.items() if w >= MIN_WEIGHT), key=lambda e: (-counts[e] * weight[e], -len(e), e))[:CANDIDATE_ENTRIES]
    place = {e: i for i, e in enumerate(able)}
    holds = np.zeros((len(able), len(toxic)), dtype=np.float32)
    for column, text in enumerate(toxic):
        holds[[place[e] for e in entries_in(text) if e in place], column] = 1
    longer = np.array([len(e) for e in able]) * 1e-3
    weights = np.array([weight[e] for e in able])
    found, lexicon = np.zeros(len(toxic), dtype=np.float32), {}
    while len(able):
        gain = holds @ (found < COVER).astype(np.float32)
        best = int(np.argmax(np.where(gain >= MIN_SUPPORT, gain * weights + longer, -1)))
        if gain[best] < MIN_SUPPORT:
            break
        lexicon[able[best]] = float(weights[best])
        found += holds[best]
        stem = able[best].removesuffix("*")
        for i, e in enumerate(able):  # what matches the same words would count them again
            if e.startswith(stem) or stem.startswith(e.removesuffix("*")):
                holds[i] = 0
    return lexicon


def find_exceptions(toxic: list[str], clean: list[str], model: ToxicityModel) -> frozenset[str]:
    """Two-word phrases around an entry that occur in clean texts only."""
    automaton = model.automaton()

    def phrases(text: str) -> set[str]:
        return {p for first, _ in model.hits(text, automaton) for p in phrases_at(text, first)}

    seen = Counter(p for text in clean for p in phrases(text))
    return frozenset(p for p, n in seen.items() if n >= MIN_SUPPORT) - {p for text in toxic for p in phrases(text)}


def fit_curve(signals: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Level and slope of a logistic curve, by Newton's method with a weak prior."""
    x, b = np.column_stack([np.ones_like(signals), signals]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (toxic - p) - 0.01 * b)
        b = b + np.clip(step, -5, 5)
    return float(b[0]), float(b[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic") -> ToxicityModel:
    """Learn a model from labelled documents.

    ``labels`` holds ids and 0/1 labels of the rows to learn from; NULL labels
    are ignored.  At most ``TOXIC_SAMPLE`` and ``CLEAN_SAMPLE`` rows are used,
    picked by a hash of the id.  With only one class, every text scores low."""
    known = labels.select(F.col(id_column).alias("__id"), F.col(label_column).alias("__toxic"))
    picked = [known.filter(F.col("__toxic") == value).orderBy(F.xxhash64("__id"), "__id").limit(most)
              for value, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # at most as many rows as the two limits allow
    rows = docs.select(F.col(id_column).alias("__id"), F.col(text_column).alias("__text")).join(sample, "__id")

    tables = ScratchTables(docs.sparkSession)
    sampled = tables.write("sample", rows)  # one job reads all documents; the few rows kept are then read at once
    texts: dict[bool, list[str]] = {True: [], False: []}
    for row in sampled.coalesce(1).toLocalIterator():
        texts[row["__toxic"] == 1].append(fold(row["__text"] or ""))
    tables.drop()
    toxic, clean = texts[True], texts[False]
    if not toxic or not clean:
        return ToxicityModel()
    model = ToxicityModel(choose_lexicon(toxic, clean))
    model.exceptions = find_exceptions(toxic, clean, model)
    automaton = model.automaton()
    signals = np.array([model.signal(text, automaton) for text in toxic + clean])
    model.level, model.slope = fit_curve(signals, np.repeat([1.0, 0.0], [len(toxic), len(clean)]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1: ``doc_id, score, predicted``.

    ``predicted`` is 1 from a score of 0.5.  NULL and empty texts score as texts
    without any entry.  Repeated rows are scored each; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton()
        for batch in batches:
            scores = pa.array([shared.value.score(shared.value.signal(text.as_py() or "", automaton))
                               for text in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores, pc.cast(pc.greater_equal(scores, 0.5), pa.int32())],
                                             names=["doc_id", "score", "predicted"])

    return docs.select(id_column, text_column).mapInArrow(run, f"doc_id {id_kind}, score double, predicted int")


def remove_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more; all columns stay."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton()
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(shared.value.signal(text.as_py() or "", automaton)) < 0.5
                                         for text in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
