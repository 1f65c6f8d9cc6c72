"""Toxicity scores from a weighted finite-state grammar over clauses."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of each role in a clause, known before any training.
INSULTS = "idiot idiots moron morons stupid loser losers scum trash worthless pathetic disgusting clown clowns dumb imbecile filth vermin"
THREATS = "kill hurt destroy beat shoot stab burn murder strangle"
TARGETS = "you your yourself he she him her they them people these those du ihr sie tu vous ils elle usted ellos ellas"
NEGATIONS = "not never no isn't aren't nicht kein keine ne pas jamais nunca ningún"
REPORTS = "said says wrote called quoted reported claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó"

#: Training examples of toxic documents in which a learned word must occur, at least and as a share.
LEAST_DOCUMENTS, LEAST_SHARE = 4, 0.02
STEMS = (4, 5, 6, 7, 8)
#: Terms that a task counts before it hands its counts on.
MOST_TERMS = 500_000
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.,;:!?\n]")

Machine = dict[tuple[str, str], tuple[str, float]]

# One transducer per construction: (state, role of the word) -> (next state, factor on the weight of
# an insult or threat). What is not listed leaves the state and weight alone.
TARGET: Machine = {("start", "target"): ("aimed", 1.0), ("aimed", "insult"): ("aimed", 1.5), ("aimed", "threat"): ("aimed", 1.5)}
NEGATION: Machine = {
    ("start", "negation"): ("two", 1.0), ("two", "negation"): ("two", 1.0), ("one", "negation"): ("two", 1.0),
    ("two", "other"): ("one", 1.0), ("one", "other"): ("start", 1.0), ("two", "target"): ("one", 1.0), ("one", "target"): ("start", 1.0),
    ("two", "insult"): ("start", 0.5), ("one", "insult"): ("start", 0.5), ("two", "threat"): ("start", 0.5), ("one", "threat"): ("start", 0.5),
}
REPORT: Machine = {("start", "report"): ("told", 1.0), ("told", "insult"): ("told", 0.6), ("told", "threat"): ("told", 0.6)}
THREAT: Machine = {("start", "threat"): ("open", 0.0), ("open", "target"): ("start", 1.0), ("open", "threat"): ("open", 0.0)}
ROLES = ("insult", "threat", "target", "negation", "report", "other")


def compose(*machines: Machine) -> dict[tuple[tuple[str, ...], str], tuple[tuple[str, ...], float]]:
    """One transducer that runs all ``machines`` side by side and multiplies their weights."""
    start = ("start",) * len(machines)
    table, open_states = {}, [start]
    while open_states:
        state = open_states.pop()
        for role in ROLES:
            steps = [m.get((s, role), (s, 1.0)) for m, s in zip(machines, state)]
            follow = tuple(s for s, _ in steps)
            table[state, role] = follow, float(np.prod([w for _, w in steps]))
            if (follow, "other") not in table and follow not in open_states:
                open_states.append(follow)
    return table


GRAMMAR = compose(TARGET, NEGATION, REPORT)


@dataclass
class ToxicityModel:
    """Weights of insulting words and word beginnings (ending in ``*``), and the calibration of a
    document's score."""

    insults: dict[str, float]
    slope: float = 1.0
    intercept: float = -1.5
    roles: dict[str, str] = field(init=False)

    def __post_init__(self) -> None:
        self.roles = {w: role for role, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS),
                                                  ("threat", THREATS)) for w in words.split()}

    def automaton(self) -> ahocorasick.Automaton:
        """Finds where a clause may hold an insult or threat."""
        found = ahocorasick.Automaton()
        for word in {*(w.rstrip("*") for w in self.insults), *THREATS.split()}:
            found.add_word(word, len(word))
        found.make_automaton()
        return found

    def weight(self, word: str) -> float:
        return max(self.insults.get(word, 0.0), *(self.insults.get(f"{word[:n]}*", 0.0) for n in STEMS if len(word) >= n), 0.0)

    def clause(self, text: str) -> float:
        """Weight of one lower-case clause: each insult or aimed threat, changed by what leads to it."""
        state, threat, total, pending = ("start",) * 3, "start", 0.0, 0.0
        for word in WORD.findall(text):
            own = self.weight(word)
            role = "insult" if own else self.roles.get(word, "other")
            state, factor = GRAMMAR[state, role]
            if own:
                total += own * factor
            elif role == "threat":
                pending = 2.0 * factor
            threat, complete = THREAT.get((threat, role), (threat, 0.0))
            total += complete * pending
        return total

    def evidence(self, text: str | None, automaton: ahocorasick.Automaton) -> float:
        """Sum of the weights of all matched clauses, each clause read once."""
        low, done, total = (text or "").lower(), -1, 0.0
        for last, size in automaton.iter(low):
            start = last - size + 1
            if start <= done or (start and low[start - 1].isalpha()):
                continue
            begin = start
            while begin > done + 1 and not CLAUSE_END.match(low, begin - 1):
                begin -= 1
            end = CLAUSE_END.search(low, last)
            done = end.start() if end else len(low)
            total += self.clause(low[begin:done])
        return total


def _terms(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return words | {f"{w[:n]}*" for w in words for n in STEMS if len(w) >= n}


def _count_terms(texts: DataFrame, wanted: frozenset[str] | None = None) -> DataFrame:
    """``(term, n)``: documents that hold each word or word beginning; the empty term counts them all."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                terms = _terms(text)
                seen.update(terms if wanted is None else terms & wanted)
                seen[""] += 1
                if len(seen) > MOST_TERMS:
                    yield pd.DataFrame({"term": list(seen), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"term": list(seen), "n": list(seen.values())})

    return texts.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _calibrate(evidence: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a ridge-regularized logistic regression by Newton's method."""
    x = np.column_stack([evidence, np.ones(len(evidence))])
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([0.1, 0.1])
        beta += np.linalg.solve(hessian, x.T @ (weight * (label - p)) - 0.1 * beta)
    return float(beta[0]), float(beta[1])


def fit_toxicity(texts: DataFrame) -> ToxicityModel:
    """Learn the words that mark toxic documents from all rows of ``(text, label)``, 1 being toxic.

    Documents that differ only in case and white space count once, so copies lend their words no
    weight. A word or word beginning is learned when enough toxic documents hold it and it is at
    least eight times as frequent among them as among others; its weight is the logarithm of that
    ratio. Only words that pass the first test, at most a few ten thousand because each needs a
    share of the documents, are looked up in the others. Without examples of both classes the
    built-in words and calibration remain.
    """
    plain = F.trim(F.regexp_replace(F.lower("text"), r"\s+", " "))
    distinct = texts.withColumn("digest", F.md5(plain)).dropDuplicates(["digest", "label"])
    counts = _count_terms(distinct.filter("label = 1"))
    documents = counts.filter("term = ''").first()
    model = ToxicityModel({w: 3.0 for w in INSULTS.split()})
    if documents is None:
        return model
    least = max(LEAST_DOCUMENTS, LEAST_SHARE * documents["n"])
    toxic = {r["term"]: r["n"] for r in counts.filter(F.col("n") >= least).collect()}
    toxic[""] = documents["n"]
    clean = {r["term"]: r["n"] for r in _count_terms(distinct.filter("label = 0"), frozenset(toxic)).collect()}
    if not clean:
        return model
    insults = dict(model.insults)
    for term, n in toxic.items():
        weight = np.log((n + 0.5) / (toxic[""] + 1)) - np.log((clean.get(term, 0) + 0.5) / (clean[""] + 1))
        if term and weight >= np.log(8) and n >= clean.get(term, 0):
            insults[term] = float(weight)
    insults = {w: v for w, v in insults.items() if not any(insults.get(f"{w[:n]}*", 0) >= v for n in STEMS if n < len(w.rstrip("*")))}
    model = ToxicityModel(insults)
    steps = (
        texts.select("label", F.round(F.log1p(evidence(F.col("text"), model)), 1).alias("step"))
        .groupBy("label", "step").agg(F.count(F.lit(1)).alias("n")).toPandas()
    )
    slope, intercept = _calibrate(steps["step"].to_numpy(float), steps["label"].to_numpy(float), steps["n"].to_numpy(float))
    return ToxicityModel(insults, slope, intercept)


def evidence(text: Column, model: ToxicityModel) -> Column:
    """Summed weight of the clauses of a text that match the grammar."""
    @F.pandas_udf("double")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = model.automaton()
        for batch in texts:
            yield pd.Series([model.evidence(t, automaton) for t in batch], dtype="float64")

    return of(text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null and empty texts have no evidence and score lowest."""
    return 1 / (1 + F.exp(-(F.lit(model.slope) * F.log1p(evidence(text, model)) + F.lit(model.intercept))))
