"""Toxicity scores from a weighted finite-state pattern grammar.

Words become symbols: insult, threat, target, negation, report, clause end, or
other. Small transducers rewrite them by context: an insult after a target is
aimed, after a negation it is negated, after a verb of speech it is reported,
and a threat needs a target. Their composition is one machine that reads a
text once and yields its matched clauses.

Which words insult, and how strongly, is learned from labelled texts: a word
counts by its longest learned beginning, weighted by how much likelier toxic
texts are to hold it. A logistic model then weighs the kinds of clauses.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlens.functions.workers import ship_by_value
from nftlens.llm.common import stored

#: Bounds of the fitted model: labelled texts read, learned word beginnings.
TRAINING_ROWS = 12_000
LEXICON_TERMS = 5_000
THRESHOLD = 0.3
#: A learned beginning has this many characters, or is a whole word.
BEGINNINGS = range(4, 10)
#: Labelled toxic texts that must hold a beginning, and the least log odds.
LEAST_TEXTS, LEAST_WEIGHT = 4, 1.0
#: How far a negation reaches, in words.
REACH = 3

INSULTS = """idiot moron stupid dumb loser scum trash pathetic worthless disgusting fool clown imbecile
 connard crétin débile ordure abruti dummkopf trottel abschaum arschloch imbécil estúpido basura escoria""".split()
THREATS = "kill hurt destroy burn shoot stab beat tuer frapper détruire töten schlagen vernichten matar golpear destruir".split()
TARGETS = "you your they them he she him her tu toi vous ils elles du dich ihr sie tú te ustedes ellos ellas".split()
NEGATIONS = "not never no isn't aren't don't pas jamais nicht nie kein keine nunca jamás".split()
REPORTS = "said says wrote claims claimed quoted dit écrit sagte sagt schrieb dijo dice escribió".split()

#: Symbols: I insult, T threat, Y target, N negation, R report, . clause end,
#: o other; written by the transducers: A aimed, D denied, Q reported, K threat.
ALPHABET = "ITYNR.oADQK"
KINDS = "IADQK"
WORDS = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;:|\n]")


@dataclass(frozen=True)
class Transducer:
    """``arcs[state, symbol] = (next state, written symbol)``; a missing arc
    stays in its state and copies. State 0 is the start."""

    arcs: dict

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (state, symbol))

    def then(self, other: Transducer) -> Transducer:
        """The machine that feeds this one's output to ``other``."""
        number, open_, arcs = {(0, 0): 0}, [(0, 0)], {}
        for pair in open_:
            for symbol in ALPHABET:
                a, middle = self.step(pair[0], symbol)
                b, out = other.step(pair[1], middle)
                if (a, b) not in number:
                    number[a, b] = len(number)
                    open_.append((a, b))
                arcs[number[pair], symbol] = number[a, b], out
        return Transducer(arcs)


def grammar() -> Transducer:
    """Negation, then report, then target, then threat."""
    fades = {(k, s): (k - 1, s) for k in range(1, REACH + 1) for s in "oYRT"}
    negation = Transducer(fades | {(k, "N"): (REACH, "N") for k in range(REACH + 1)} | {(k, "."): (0, ".") for k in range(REACH + 1)}
                          | {(k, "I"): (k - 1, "D") for k in range(1, REACH + 1)})
    report = Transducer({(0, "R"): (1, "R"), (1, "."): (0, "."), (1, "I"): (1, "Q"), (1, "T"): (1, "o")})
    target = Transducer({(0, "Y"): (1, "Y"), (1, "."): (0, "."), (1, "I"): (1, "A")})
    threat = Transducer({(0, "T"): (1, "T"), (1, "."): (0, "."), (1, "Y"): (0, "K")})
    return negation.then(report).then(target).then(threat)


class Matcher:
    """Features of a text: per kind of match its summed weight, the heaviest
    clause, and the weight per clause. All zero without a match."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon, self.machine = lexicon, grammar()
        self.symbols = {w: (s, 0.0) for s, ws in (("R", REPORTS), ("N", NEGATIONS), ("Y", TARGETS), ("T", THREATS)) for w in ws}
        self.symbol = lru_cache(200_000)(self.look_up)

    def look_up(self, word: str) -> tuple[str, float]:
        if word in self.symbols:
            return self.symbols[word]
        if not word[0].isalnum():
            return ".", 0.0
        for term in (word + "$", *(word[:k] for k in reversed(BEGINNINGS) if k <= len(word))):
            if term in self.lexicon:
                return "I", self.lexicon[term]
        return "o", 0.0

    def features(self, text: str | None) -> list[float]:
        found = [self.symbol(w) for w in WORDS.findall((text or "").lower())]
        sums, clause, heaviest, clauses = dict.fromkeys(KINDS, 0.0), 0.0, 0.0, 1
        if any(s in "IT" for s, _ in found):
            state, step = 0, self.machine.arcs
            for symbol, weight in found:
                state, out = step[state, symbol]
                if out in sums:
                    sums[out] += weight or 1.0
                    clause += weight or 1.0
                    heaviest = max(heaviest, clause)
                elif out == ".":
                    clauses, clause = clauses + 1, 0.0
        total = sum(sums.values())
        return [*np.log1p(list(sums.values())), np.log1p(total), np.log1p(heaviest), np.log1p(10 * total / (10 + len(found)))]


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    weights: np.ndarray

    def score(self, features: list[list[float]]) -> np.ndarray:
        x = np.column_stack((np.ones(len(features)), np.array(features, float).reshape(len(features), -1)))
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (intercept first) by Newton's method."""
    x = np.column_stack((np.ones(len(x)), x))
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-3] + [ridge] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` of ``labels(doc_id, toxic)``, drawn by a hash
    of doc_id. Clause weights are fitted to each half of them as matched with
    the other half's lexicon; the model's lexicon comes from both.

    Labels that are null, or without a document, don't count; of contradictory
    ones, toxic holds. With no usable label, the built-in insults decide.
    """
    drawn = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = drawn.withColumn("draw", F.xxhash64("doc_id")).orderBy("draw", "doc_id").limit(rows)
    sample = stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
                    .select("text", F.col("toxic").cast("int").alias("toxic"), F.pmod("draw", F.lit(2)).cast("int").alias("half")))

    def terms(batches):
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, toxic, half in zip(batch["text"], batch["toxic"], batch["half"]):
                held = set()
                for w in set(WORDS.findall(text.lower())):
                    if w[0].isalnum():
                        held.update([w + "$", *(w[:k] for k in BEGINNINGS if k <= len(w))])
                for t in held:
                    counts.setdefault(t, [0, 0, 0, 0])[2 * half + toxic] += 1
            yield pd.DataFrame([(t, *c) for t, c in counts.items()], columns=["term", "n0", "n1", "n2", "n3"])

    # n0, n1: clean and toxic texts of one half; n2, n3: of the other.
    sizes = np.zeros(4)
    for r in sample.groupBy("half", "toxic").count().collect():
        sizes[2 * r["half"] + r["toxic"]] = r["count"]
    odds = F.log((F.col("n1") + F.col("n3") + 0.1) / (sizes[1] + sizes[3] + 1)) - F.log((F.col("n0") + F.col("n2") + 0.5) / (sizes[0] + sizes[2] + 1))
    found = (
        sample.mapInPandas(terms, "term string, n0 long, n1 long, n2 long, n3 long")
        .groupBy("term").agg(*[F.sum(c).alias(c) for c in ("n0", "n1", "n2", "n3")])
        .where(F.col("n1") + F.col("n3") >= LEAST_TEXTS).where(odds >= LEAST_WEIGHT)
        .orderBy(F.desc(odds * (F.col("n1") + F.col("n3"))), "term").limit(LEXICON_TERMS).collect()
    )

    def lexicon(halves: tuple[int, ...]) -> dict[str, float]:
        clean, toxic = (sum(sizes[2 * h + k] for h in halves) + 1 for k in (0, 1))
        out = {w + "$": 3.0 for w in INSULTS}
        for r in found:
            n, m = (sum(r[1 + 2 * h + k] for h in halves) for k in (0, 1))
            weight = float(np.log((m + 0.1) / toxic) - np.log((n + 0.5) / clean))
            if m >= LEAST_TEXTS * len(halves) / 2 and weight >= LEAST_WEIGHT:
                out[r.term] = weight
        return out

    others = [lexicon((1,)), lexicon((0,))]

    def measured(batches):
        matchers = [Matcher(x) for x in others]
        for batch in batches:
            yield pd.DataFrame({"f": [matchers[h].features(t) for t, h in zip(batch["text"], batch["half"])], "toxic": batch["toxic"]})

    got = sample.mapInPandas(measured, "f array<double>, toxic int").collect()
    # One made-up row of each kind keeps the fit defined on few labels.
    x = [Matcher(others[0]).features(t) for t in ("", f"you {INSULTS[0]}")] + [r.f for r in got]
    y = [0, 1] + [r.toxic for r in got]
    order = sorted(range(len(y)), key=lambda i: (y[i], x[i]))  # the same sums in any order of arrival
    return ToxicityModel(lexicon((0, 1)), logistic(np.array(x, float)[order], np.array(y, float)[order]))


def toxicity(text, model: ToxicityModel):
    """Score column from 0 to 1; null and empty texts get the score of a text
    without matches."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        matcher = Matcher(model.lexicon)
        return pd.Series(model.score([matcher.features(t) for t in texts]) if len(texts) else [], dtype=float)

    return of(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they are."""
    doc = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), toxicity(F.col("text"), model).alias("score"))
    return doc.where(F.col("score") < threshold).select("doc.*")


ship_by_value(__name__)
