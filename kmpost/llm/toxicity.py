"""Toxicity of texts from a learned lexicon, found in any spelling and weighed by context.

Terms that mark toxic texts are learned from labelled documents. They are held in a trie, and the trie is
walked together with a Levenshtein automaton, so one pass over a word finds every term within its allowed
number of edits. Two swapped letters are one edit. Digits and signs in place of letters and repeated letters, which
hardly ever turn one proper word into another, cost less than an edit. The words around a match decide how much it counts: a quoted or reported insult weighs less
than a direct one. A logistic model turns the weighted matches of a text into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kmpost.llm.worker_models import worker_model

#: Labelled documents to learn from, at most.
TRAINING_ROWS = 20_000
#: Toxic training documents that must hold a term.
SUPPORT = 3
#: Strength with which learned weights are held near their start.
PENALTY = 0.05
WORDS = re.compile(r"[^\W\d_]+")
#: What may hold a disguised word: letters, digits and the signs put in place of letters.
TOKENS = re.compile(r"[\w@$*!#]+")
SIGNS = "@$*!#_"
#: Signs that hide any letter, and letters that digits and signs look like.
MASKS = frozenset("*#_")
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g", "@": "a",
              "$": "s", "!": "i"}
#: Costs of an edit and of a disguised or repeated letter, and what terms from some length on may cost, longest first.
EDIT, DISGUISE = 3, 1
ALLOWED = ((9, 2 * EDIT), (5, EDIT), (4, 2 * DISGUISE))
#: Weights before learning, relative to a term's log odds: of the term itself, and of a misspelling.
EXACT_START = 0.6
MISSPELLED_START = 0.3
#: Words on each side of a match that make up its context, and what a match in a quotation counts.
WINDOW = 6
QUOTED = 0.4
QUOTES = re.compile("[\"“”„«»]")
REPORTING = frozenset("said says called calls wrote writes quote quoted word term insult slur "
                      "sagte nannte schrieb wort dit appelé écrit mot dijo llamó escribió palabra".split())


class FuzzyLexicon:
    """Terms in a trie, matched by a Levenshtein automaton that is made deterministic as it is used.

    A state is the set of places that the letters read so far can reach, with the cost of each. A place is a trie node
    and, within a swap, the letter that must follow to complete it.
    """

    REMEMBERED = 200_000

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.letters = [""]
        self.ends: dict[int, int] = {}
        self.allowed = [next((cost for length, cost in ALLOWED if len(t) >= length), 0) for t in terms]
        self.reach = [0]
        for number, term in enumerate(terms):
            node = 0
            self.reach[0] = max(self.reach[0], self.allowed[number])
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.letters.append(letter)
                    self.reach.append(0)
                node = self.children[node][letter]
                self.reach[node] = max(self.reach[node], self.allowed[number])
            self.ends[node] = number
        self._restart()

    def _restart(self) -> None:
        self.numbers: dict[frozenset, int] = {frozenset(): 0}
        self.states: list[frozenset] = [frozenset()]
        self.moves: list[dict[str, int]] = [{}]
        self.start = self._number([(0, "", 0)])
        self.dead: set[str] = set()
        self.known: dict[str, list[tuple[int, int]]] = {}

    def _number(self, reached: list[tuple[int, str, int]]) -> int:
        """State of these places and those one missing letter further: without a whole syllable it is another word."""
        further = [(child, "", cost + EDIT) for node, awaited, cost in reached
                   if not awaited and cost + EDIT <= self.reach[node] for child in self.children[node].values()]
        least: dict[tuple[int, str], int] = {}
        for node, awaited, cost in reached + further:
            if cost <= self.reach[node] and cost < least.get((node, awaited), cost + 1):
                least[node, awaited] = cost
        state = frozenset(least.items())
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        return self.numbers[state]

    def _move(self, number: int, letter: str) -> int:
        reached = []
        looks = LOOKS_LIKE.get(letter, "")
        for (node, awaited), cost in self.states[number]:
            if awaited:
                if letter == awaited:
                    reached.append((node, "", cost))
                continue
            children, reach = self.children[node], self.reach[node]
            if letter in children:
                reached.append((children[letter], "", cost))
            if cost + DISGUISE <= reach:
                if letter == self.letters[node]:
                    reached.append((node, "", cost + DISGUISE))
                if letter in MASKS or looks:
                    reached += [(child, "", cost + DISGUISE) for own, child in children.items()
                                if letter in MASKS or own in looks]
            if cost + EDIT <= reach:
                reached.append((node, "", cost + EDIT))
                for own, child in children.items():
                    reached.append((child, "", cost + EDIT))
                    if own != letter and letter in self.children[child]:
                        reached.append((self.children[child][letter], own, cost + EDIT))
        found = self.moves[number][letter] = self._number(reached)
        return found

    def match(self, word: str) -> tuple[int, int] | None:
        """(term number, edits) of the nearest term within its allowed cost; disguised letters count as an edit."""
        state = self.start
        for at, letter in enumerate(word):
            following = self.moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if not state:
                if at < 4:
                    self.dead.add(word[:4])
                return None
        found = [(cost, self.ends[node]) for (node, awaited), cost in self.states[state]
                 if not awaited and node in self.ends and cost <= self.allowed[self.ends[node]]]
        if not found:
            return None
        cost, term = min(found)
        return term, -(-cost // EDIT)

    def _hits(self, token: str) -> list[tuple[int, int]]:
        """Matches of a token: of the words in it, or else of all of it with digits and signs as letters."""
        if token.isalpha():
            hit = self.match(token)
            return [hit] if hit else []
        words = WORDS.findall(token)
        hits = [hit for hit in map(self.match, words) if hit]
        if not hits and words:
            hits = [hit for hit in map(self.match, {token, token.strip(SIGNS)}) if hit][:1]
        return hits

    def matches(self, text: str) -> dict[str, list[tuple[int, int]]]:
        """Matched tokens of a lowercase text."""
        if max(len(self.states), len(self.dead), len(self.known)) > self.REMEMBERED:
            self._restart()
        dead, known = self.dead, self.known
        found = {}
        for token in set(TOKENS.findall(text)):
            hits = known.get(token)
            if hits is None:
                if token[:4] in dead and token.isalpha():
                    continue
                hits = known[token] = self._hits(token)
            if hits:
                found[token] = hits
        return found


def shared_lexicon(terms: tuple[str, ...]) -> FuzzyLexicon:
    """The lexicon of a Python worker, which keeps its automaton from task to task."""
    return worker_model(FuzzyLexicon, terms)


def term_strengths(lexicon: FuzzyLexicon, text: str | None) -> dict[int, float]:
    """How strongly a text holds each term: the strongest of its matches in their contexts.

    Keys are 2 * term for the term itself and 2 * term + 1 for misspellings of it.
    """
    lowered = (text or "").lower()
    found = lexicon.matches(lowered)
    strengths: dict[int, float] = {}
    if not found:
        return strengths
    words = [(m.group(), m.start(), m.end()) for m in TOKENS.finditer(lowered) if WORDS.search(m.group())]
    for at, (word, start, end) in enumerate(words):
        if word in found:
            before, after = words[max(0, at - WINDOW):at], words[at + 1:at + 1 + WINDOW]
            left = lowered[before[0][1] if before else start:start]
            right = lowered[end:after[-1][2] if after else end]
            quoted = QUOTES.search(left) and QUOTES.search(right) or any(
                w.strip(SIGNS) in REPORTING for w, _, _ in before)
            for term, edits in found[word]:
                key = 2 * term + (edits > 0)
                strengths[key] = max(strengths.get(key, 0.0), QUOTED if quoted else 1.0)
    return strengths


@dataclass
class ToxicityModel:
    """Learned terms, two weights for each (itself, misspelled) and the score of a text without any, as log odds."""

    terms: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    bias: float = -4.0

    def score(self, strengths: dict[int, float]) -> float:
        total = self.bias + sum(self.weights[t] * s for t, s in strengths.items())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def _fit_weights(rows: list[tuple[float, dict[int, float]]], prior: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps, held near ``prior``, over sparse rows (label, strengths)."""
    labels = np.array([label for label, _ in rows], np.float64)
    at = np.array([i for i, (_, s) in enumerate(rows) for _ in s], np.int64)
    terms = np.array([t for _, s in rows for t in s], np.int64)
    values = np.array([v for _, s in rows for v in s.values()], np.float64)
    weights, bias = prior.copy(), -3.0
    speed, bias_speed = np.full(len(prior), 1e-8), 1e-8
    for _ in range(400):
        total = bias + np.bincount(at, values * weights[terms], len(labels))
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels
        slope = np.bincount(terms, values * error[at], len(prior)) + PENALTY * (weights - prior)
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed)
        bias_slope = error.sum() + PENALTY * (bias + 3.0)
        bias_speed += bias_slope**2
        bias -= 0.5 * bias_slope / math.sqrt(bias_speed)
    return weights, bias


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from the ``labels`` (doc_id, toxic 0/1) of ``docs`` (doc_id, text).

    Uses at most ``TRAINING_ROWS`` labels, in hashed order. Null labels and texts are left out; a document with
    both labels counts as toxic. Without toxic examples no text scores high.
    """
    chosen = (labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    sample = (docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("text", "toxic").distinct().persist())
    classes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = classes.get(1, 0), classes.get(0, 0)
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{2,}"), F.lit(0))))
    marks = (sample.filter("toxic = 1").select(words.alias("term")).groupBy("term").agg(F.count("*").alias("held"))
             .filter(F.col("held") >= SUPPORT))
    outside = sample.filter("toxic = 0").select(words.alias("term")).groupBy("term").agg(F.count("*").alias("clean"))
    odds = F.log((F.col("held") + 0.5) / (toxic + 1)) - F.log((F.coalesce("clean", F.lit(0)) + 0.5) / (clean + 1))
    # Words of at most TRAINING_ROWS texts.
    found = marks.join(outside, "term", "left").withColumn("odds", odds).filter(F.col("odds") > 2.5).orderBy("term").collect()
    terms = [r["term"] for r in found]
    if not terms:
        sample.unpersist()
        return ToxicityModel()

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared_lexicon(tuple(terms))
        for batch in batches:
            each = [term_strengths(lexicon, t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").cast(pa.int32()), pa.array([list(s) for s in each], pa.list_(pa.int32())),
                 pa.array([list(s.values()) for s in each], pa.list_(pa.float64()))], ["toxic", "terms", "strengths"])

    rows = sample.mapInArrow(strengths, "toxic int, terms array<int>, strengths array<double>").collect()
    sample.unpersist()
    rows = [(r["toxic"], dict(zip(r["terms"], r["strengths"], strict=True))) for r in rows]
    odds = np.array([r["odds"] for r in found])
    start = np.stack((EXACT_START * odds, MISSPELLED_START * odds), axis=1).reshape(-1)
    weights, bias = _fit_weights(rows, start)
    kept = np.flatnonzero(weights[::2] > 0.3)
    return ToxicityModel([terms[i] for i in kept], weights.reshape(-1, 2)[kept].reshape(-1), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``matched_terms`` to the rows of ``docs`` (doc_id, text), which keep only these.

    Null and empty texts get the score of a text without matches.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared_lexicon(tuple(model.terms))
        for batch in batches:
            each = [term_strengths(lexicon, t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([model.score(s) for s in each], pa.float64()),
                 pa.array([[model.terms[t // 2] for t in s] for s in each], pa.list_(pa.string()))],
                ["doc_id", "score", "matched_terms"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score, "doc_id bigint, score double, matched_terms array<string>")


def clean_documents(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns.

    Null and empty texts score like a text without matches, so they stay. Python gets the texts only.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        lexicon = shared_lexicon(tuple(model.terms))
        return pd.Series([model.score(term_strengths(lexicon, t)) for t in texts], dtype="float64")

    return docs.filter(score("text") < threshold)
