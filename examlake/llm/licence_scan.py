"""Finds licence notices in documents and names their family.

A paragraph (a line of the text) is described by its word n-grams of one to three
words. A logistic regression over these sparse features, trained on public notices
and on sentences that only share their words, gives each family a probability,
and ``unknown`` one as well. The probabilities are calibrated by a temperature fitted
on examples kept out of training, among them licences that the classifier never saw.
A prediction counts only if the paragraph also matches one of the family's templates,
and shares with them an n-gram that no other licence has: words that stand around any
licence's name say nothing about the family.

A long line may hold a notice among other words, and any line may name several
licences. So overlapping runs of its words are classified and confirmed as well, and
every family found is returned with its place. A run counts for a further family only if
no family found before explains it as well: part of an LGPL notice is no GPL notice.

N-grams of nothing but common words are no features, so ordinary prose has none and
is ``unknown`` without being scored.

Null and empty texts hold no notice. Repeated rows each get their own result, and an
empty table gives an empty one. A column named ``notices`` is replaced.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.licence_texts import FRAMES, LEFT_OUT_LICENCES, NOT_LICENCES, OTHER_LICENCES, TEMPLATES
from examlake.sources.tables import read_table

UNKNOWN = "unknown"
WORD = re.compile(r"[^\W_]+")
COMMON = frozenset(
    "a all along also an and any are as at be been by can do for from had has have he his if in is it its may no not of on or "
    "other she such that the their then they this to under was we were which who will with without would you your".split()
)
LARGEST_NGRAM = 3
CONFIRMED = 0.6  # share of n-grams in common with a template
SHORTEST_NAME = 4  # characters of an n-gram that can name a family
WINDOWS = (6, 12, 24)  # words of the runs that are looked at within a line
EXAMPLES = 12  # shortened copies of each template or sentence, a quarter of them kept out
STEPS, RATE, PENALTY = 400, 2.0, 1e-4

NOTICE = "array<struct<paragraph: int, first: int, last: int, family: string, probability: double, match: double>>"


def words_of(paragraph: str) -> list[str]:
    return WORD.findall(paragraph.lower())


def telling(word: str) -> bool:
    return word not in COMMON and not word.isdigit()


def ngrams(words: list[str]) -> set[str]:
    """N-grams with at least one telling word."""
    found = set()
    for size in range(1, LARGEST_NGRAM + 1):
        for at in range(len(words) - size + 1):
            part = words[at : at + size]
            if any(map(telling, part)):
                found.add(" ".join(part))
    return found


@dataclass
class LicenceModel:
    families: list[str]  # unknown comes last
    features: dict[str, int]
    weights: np.ndarray  # features by families
    bias: np.ndarray
    temperature: float
    templates: dict[str, list[set[str]]]
    signs: frozenset[str]  # one word of each n-gram in ``names``; a text without them has no notice
    names: dict[str, set[str]]  # n-grams that only the family's templates have
    phrases: frozenset[str]  # all of them

    def probabilities(self, features: set[str]) -> np.ndarray:
        known = [self.features[x] for x in features if x in self.features]
        return _softmax((_scaled(len(features)) * self.weights[known].sum(0) + self.bias)[None] / self.temperature)[0]

    def shared(self, found: set[str], family: str) -> int:
        """Most n-grams in common with a template of the family."""
        return max((len(found & own) for own in self.templates.get(family, ())), default=0)

    def named(self, words: list[str]) -> list[int]:
        """Places of the words that belong to an n-gram which only one licence has."""
        found = []
        for at, word in enumerate(words):
            if word in self.signs:
                around = ((first, last) for first in range(max(0, at - LARGEST_NGRAM + 1), at + 1) for last in range(at + 1, first + LARGEST_NGRAM + 1))
                if any(" ".join(words[first:last]) in self.phrases for first, last in around):
                    found.append(at)
        return found

    def name(self, words: list[str]) -> tuple[str, float, float]:
        """Family, probability and best template match of a run of words."""
        if self.signs.isdisjoint(words):
            return UNKNOWN, 1.0, 0.0
        found = ngrams(words)
        chances = self.probabilities(found)
        best = int(chances.argmax())
        family = self.families[best]
        match = max((len(found & own) / min(len(found), len(own)) for own in self.templates.get(family, ())), default=0.0)
        confirmed = match >= CONFIRMED and not self.names[family].isdisjoint(found)
        return family if confirmed else UNKNOWN, float(chances[best]), match

    def families_in(self, paragraph: str) -> list[tuple[int, int, str, float, float]]:
        """First and last character, family, probability and match of every family in a paragraph."""
        places = [match.span() for match in WORD.finditer(paragraph)]
        words = [paragraph[a:b].lower() for a, b in places]
        named = self.named(words)
        if not named:
            return []
        family, probability, match = self.name(words)
        found = [(0, len(paragraph), family, probability, match)] if family != UNKNOWN else []
        runs = []
        for size in WINDOWS:
            for at in range(0, len(words) - size // 2, size // 3) if len(words) > size else ():
                if bisect_left(named, at) == bisect_left(named, at + size):
                    continue
                run = words[at : at + size]
                family, probability, match = self.name(run)
                if family != UNKNOWN:
                    grams = ngrams(run)
                    runs.append((self.shared(grams, family), match, -at, size, family, probability, grams))
        for hits, match, at, size, family, probability, grams in sorted(runs, key=lambda run: run[:4], reverse=True):
            if all(family != known[2] and self.shared(grams, known[2]) < hits for known in found):
                found.append((places[-at][0], places[min(size - at, len(places)) - 1][1], family, probability, match))
        return sorted(found)

    def notices(self, text: str) -> list[dict]:
        """Every known family of every paragraph."""
        found, at = [], 0
        if self.signs.isdisjoint(words_of(text)):
            return found
        for number, paragraph in enumerate(text.split("\n")):
            for first, last, family, probability, match in self.families_in(paragraph):
                found.append({"paragraph": number, "first": at + first, "last": at + last, "family": family, "probability": probability, "match": match})
            at += len(paragraph) + 1
        return found


def _scaled(count: int) -> float:
    """Long paragraphs have more features; their sum is kept in proportion."""
    return 1 / np.sqrt(max(1, count))


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(1, keepdims=True))
    return values / values.sum(1, keepdims=True)


def _examples(seed: int) -> tuple[list[set[str]], list[int], list[bool], list[str]]:
    """Whole paragraphs and shortened copies as n-grams, with their class and whether they are kept out of training."""
    chance = np.random.default_rng(seed)
    families = [*TEMPLATES, UNKNOWN]
    unknown = len(families) - 1
    rows, classes, kept_out = [set()] * EXAMPLES, [unknown] * EXAMPLES, [False] * EXAMPLES
    sources = [(number, own, False) for number, own in enumerate(TEMPLATES.values())]
    sources += [(unknown, (*NOT_LICENCES, *OTHER_LICENCES, *FRAMES), False), (unknown, LEFT_OUT_LICENCES, True)]
    for number, paragraphs, unseen in sources:
        for paragraph in paragraphs:
            words = words_of(paragraph)
            for turn in range(EXAMPLES):
                kept = words if turn % 4 == 0 else [w for w in words if chance.random() < 0.85]
                rows.append(ngrams(kept))
                classes.append(number)
                kept_out.append(unseen or turn % 4 == 3)
    return rows, classes, kept_out, families


def train(seed: int = 1) -> LicenceModel:
    """Fit the classifier on the notices of ``licence_texts`` and calibrate it."""
    rows, classes, out, families = _examples(seed)
    kept_out = np.array(out)
    features = {x: i for i, x in enumerate(sorted(set().union(*(row for row, unseen in zip(rows, out) if not unseen))))}
    table = np.zeros((len(rows), len(features)))
    for i, row in enumerate(rows):
        table[i, [features[x] for x in row if x in features]] = _scaled(len(row))
    target = np.eye(len(families))[classes]
    own, wanted = table[~kept_out], target[~kept_out]
    balance = (1 / wanted.sum(0))[wanted.argmax(1)][:, None] / len(families)
    weights, bias = np.zeros((len(features), len(families))), np.zeros(len(families))
    for _ in range(STEPS):
        slope = (_softmax(own @ weights + bias) - wanted) * balance
        weights -= RATE * 10 * (own.T @ slope + PENALTY * weights)
        bias -= RATE * slope.sum(0)
    scores, truth = table[kept_out] @ weights + bias, target[kept_out].argmax(1)
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = min(np.geomspace(0.05, 5, 60), key=loss)
    templates = {family: [ngrams(words_of(x)) for x in own] for family, own in TEMPLATES.items()}
    elsewhere = set().union(*(ngrams(words_of(x)) for x in (*FRAMES, *OTHER_LICENCES, *NOT_LICENCES)))
    phrases = {family: set().union(*own) for family, own in templates.items()}
    short = {phrase for own in phrases.values() for phrase in own if len(phrase) < SHORTEST_NAME}  # such as the German word "mit"
    names = {a: own - elsewhere - short - set().union(*(other for b, other in phrases.items() if b != a)) for a, own in phrases.items()}
    plain = {word for phrase in elsewhere for word in phrase.split()}
    # Words that other texts have as well are the last choice, so few texts are looked at closely.
    signs = frozenset(min(filter(telling, phrase.split()), key=lambda word: (word in plain, -len(word), word)) for own in names.values() for phrase in own)
    return LicenceModel(families, features, weights, bias, float(temperature), templates, signs, names, frozenset().union(*names.values()))


def licence_notices(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """``docs`` with ``notices``: place, family, probability and template match of each."""
    shared = docs.sparkSession.sparkContext.broadcast(model or train())

    @F.pandas_udf(NOTICE)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.notices(text) for text in texts], dtype=object)

    return docs.withColumn("notices", find(F.coalesce("text", F.lit(""))))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of ``documents`` its licence families and where their notices stand."""
    docs = licence_notices(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    families = F.array_sort(F.array_distinct(F.transform("notices", lambda x: x["family"])))
    return docs.select("doc_id", F.size("notices").cast("long").alias("n_notices"), families.alias("families"), "notices")
