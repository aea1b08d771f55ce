"""Toxicity of whole texts by a weighted grammar over their clauses.

Labelled texts teach which words and word beginnings insult, and how strongly.
Insults, threats, targets, negations and reporting words are the letters that
small finite-state transducers read. Composed into one machine, they weigh
every insult by what stands around it: aimed at somebody it counts more,
negated or reported less, and a threat counts once it meets a target. The
weights of a text's clauses then give a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktextprep.llm.worker import keep_nothing
from sparktextprep.session import cut_lineage

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

#: Closed classes of English, German, French and Spanish words.
TARGETS = """you your yours yourself he she they them him her his their people du dich dir dein deine ihr euch sie er ihn leute
tu te toi ton ta tes vous votre vos ils elles lui leur ti tú usted ustedes vosotros él ella ellos ellas"""
THREATS = """kill hurt destroy beat shoot burn stab strangle töten umbringen schlagen verbrennen vernichten erschießen
tuer tuerai frapper brûler détruire matar mataré golpear quemar destruir"""
NEGATIONS = """not no never neither nor isn aren wasn don won kein keine keinen keiner nicht nie niemals
ne pas jamais aucun aucune non nunca jamás ningún ninguna"""
REPORTS = """said says told called calls wrote writes claimed quoted reported sagte sagt nannte schrieb behauptete
dit disait appelé appelait écrit dijo dice llamó llamaba escribió"""

SHORTEST, LONGEST = 3, 12
REMEMBERED_WORDS = 300_000
REMEMBERED_BYTES = 48

_CLAUSE_ENDS = b".!?;:,\n\r"
_MARKS = bytes(b if chr(b).isalpha() or b >= 128 else 10 if b in _CLAUSE_ENDS else 32 for b in range(256))
#: Spaces, quotes and dashes outside ASCII, in UTF-8.
_OTHER_SIGNS = re.compile(rb"\xc2[\x80-\xbf]|\xe2\x80[\x80-\xbf]|\xe3\x80[\x80-\x82]")


@dataclass
class Transducer:
    """Reads one symbol at a time; ``rules`` give the next state, the symbol passed on and a factor for its weight.

    Without a rule the symbol passes unchanged and the machine takes one step
    back towards state 0, which it starts in. A state so says for how many
    words something still holds.
    """

    rules: dict[tuple[int, int], tuple[int, int, float]]
    lasting: frozenset[int] = frozenset()

    def read(self, state: int, symbol: int) -> tuple[int, int, float]:
        return self.rules.get((state, symbol)) or (state if state in self.lasting else max(state - 1, 0), symbol, 1.0)


def within(states: range, symbol: int, becomes: int, factor: float) -> dict[tuple[int, int], tuple[int, int, float]]:
    """Rules that change ``symbol`` while a state of ``states`` holds, and end that state."""
    return {(s, symbol): (0, becomes, factor) for s in states}


#: A reporting word halves the insults and threats up to the clause's end.
REPORTED = Transducer({(0, REPORT): (1, OTHER, 1.0), (1, INSULT): (1, INSULT, 0.5), (1, THREAT): (1, THREAT, 0.5)}, frozenset({1}))
#: A negation takes most of the weight of an insult or threat among the next three words.
NEGATED = Transducer({(s, NEGATION): (3, OTHER, 1.0) for s in range(4)}
                     | within(range(1, 4), INSULT, INSULT, 0.2) | within(range(1, 4), THREAT, THREAT, 0.2))
#: An insult within four words after a target is aimed at it. Targets pass on, as threats need them.
AIMED = Transducer({(s, TARGET): (4, TARGET, 1.0) for s in range(5)} | within(range(1, 5), INSULT, INSULT, 1.5))
#: A threat is passed on only where a target follows within three words.
THREATENED = Transducer({(s, THREAT): (3, OTHER, 1.0) for s in range(4)} | within(range(1, 4), TARGET, THREAT, 1.0))


class Grammar:
    """The composition of several transducers: each reads what the one before it passes on.

    The table of the composed machine holds the next state, the last symbol
    passed on and the product of all factors for each state and symbol.
    """

    def __init__(self, *parts: Transducer):
        numbers, self.table = {(0,) * len(parts): 0}, []
        for states in (queue := [*numbers]):
            row = []
            for symbol in range(6):
                after, factor = [], 1.0
                for part, state in zip(parts, states):
                    state, symbol, f = part.read(state, symbol)
                    after.append(state)
                    factor *= f
                if tuple(after) not in numbers:
                    numbers[tuple(after)] = len(numbers)
                    queue.append(tuple(after))
                row.append((numbers[tuple(after)], symbol, factor))
            self.table.append(row)

    def weigh(self, clause: list[tuple[int, float]], threat: float) -> float:
        """The weight of a clause, given as symbols with the weights of its insults; a threat that finds its target weighs ``threat``."""
        state, total = 0, 0.0
        for symbol, weight in clause:
            state, passed, factor = self.table[state][symbol]
            if passed == INSULT:
                total += weight * factor
            elif passed == THREAT:
                total += threat * factor
        return total


def toxic_clauses() -> Grammar:
    # A threat's factor is lost when it waits for its target, so it waits first and is negated or reported afterwards.
    return Grammar(THREATENED, REPORTED, NEGATED, AIMED)


@dataclass
class ToxicityModel:
    """``insults`` maps word beginnings to weights; ``coefficients`` and ``intercept`` turn a text's features into a score."""

    insults: dict[str, float]
    coefficients: list[float] = field(default_factory=lambda: [0.0, 0.0, 0.0])
    intercept: float = 0.0


def _weights(labelled: DataFrame, text: str, label: str, min_texts: int, max_entries: int) -> dict[str, float]:
    """Word beginnings that are more frequent in texts of label 1, with the logarithm of how much more.

    A word counts once a text, equal texts once. Of nested beginnings that
    occur in the same words only the longest stays.
    """
    words = F.explode(F.array_distinct(F.split(F.lower(text), r"[\x00-@\[-`{-\x7f\x{80}-\x{BF}\x{2000}-\x{206F}]+")))
    counted = cut_lineage(labelled.select(text, label).distinct().select(label, words.alias("word")).filter("word <> ''")
                          .groupBy("word").agg(F.count_if(F.col(label) == 1).alias("a"), F.count_if(F.col(label) == 0).alias("b")))
    a, b = counted.agg(F.coalesce(F.sum("a"), F.lit(0)), F.coalesce(F.sum("b"), F.lit(0))).first()
    starts = F.explode(F.expr(f"transform(sequence({SHORTEST}, least(length(word), {LONGEST})), n -> left(word, n))"))
    weight = F.log((F.col("a") + 0.5) / (a + 1.0)) - F.log((F.col("b") + 0.5) / (b + 1.0))
    best = (counted.filter(F.length("word") >= SHORTEST).select(starts.alias("start"), "a", "b").groupBy("start")
            .agg(F.sum("a").alias("a"), F.sum("b").alias("b")).filter(F.col("a") >= min_texts).withColumn("weight", weight)
            .filter("weight > 1").orderBy(F.desc(F.col("a") * F.col("weight")), "start").limit(max_entries))
    found = {r["start"]: (r["a"], r["weight"]) for r in best.collect()}
    nested = {s[:-1] for s, (n, _) in found.items() if n >= 0.9 * found.get(s[:-1], (math.inf,))[0]}
    return {s: w for s, (_, w) in found.items() if s not in nested}


class _Symbols(dict):
    """A word in UTF-8 to its symbol and weight; None for words that play no part."""

    def __init__(self, insults: dict[str, float]):
        super().__init__()
        self.insults = insults
        self.closed = {w: (symbol, 0.0) for symbol, words in ((TARGET, TARGETS), (THREAT, THREATS), (NEGATION, NEGATIONS), (REPORT, REPORTS))
                       for w in words.split()}

    def __missing__(self, word: bytes) -> tuple[int, float] | None:
        letters = word.decode("utf-8", "replace")
        found = self.closed.get(letters)
        for n in range(min(len(letters), LONGEST), SHORTEST - 1, -1) if found is None else ():
            if letters[:n] in self.insults:
                found = (INSULT, self.insults[letters[:n]])
                break
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found


def clause_weights(text: Column, insults: dict[str, float], threat: float = 5.0) -> Column:
    """A struct of the text's number of ``words``, of toxic ``clauses``, and their ``total`` and ``most`` weight; zeros for null.

    A word that follows itself weighs once, however often it does.
    """

    @F.pandas_udf("words long, clauses long, total double, most double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        keep_nothing()
        symbols, grammar, strong = _Symbols(insults), toxic_clauses(), {INSULT, THREAT}
        for texts in batches:
            rows = []
            for t in texts:
                n, weights = 0, []
                for clause in _OTHER_SIGNS.sub(b" ", (t or "").lower().encode("utf-8", "replace")).translate(_MARKS).split(b"\n"):
                    said = clause.split()
                    read = [*map(symbols.__getitem__, said)]
                    n += len(read)
                    if any(read) and any(x and x[0] in strong for x in read):
                        read = [x for x, word, before in zip(read, said, [b"", *said]) if word != before]
                        weight = grammar.weigh([x or (OTHER, 0.0) for x in read], threat)
                        if weight:
                            weights.append(weight)
                rows.append((n, len(weights), sum(weights), max(weights, default=0.0)))
            yield pd.DataFrame(rows, columns=["words", "clauses", "total", "most"])

    return weigh(text)


def _features(found: Column) -> list[Column]:
    """The weight of all clauses per hundred words, that weight as it is, and the heaviest clause, each on a logarithmic scale."""
    return [F.log1p(100 * found["total"] / F.greatest(found["words"], F.lit(1))), F.log1p(found["total"]), F.log1p(found["most"])]


def fit_toxicity_model(labelled: DataFrame, text: str = "text", label: str = "label", weight: str | None = None,
                       min_texts: int = 5, max_entries: int = 5_000) -> ToxicityModel:
    """Learn insults and the score from ``labelled`` texts of label 0 or 1; ``weight`` is how many texts a row stands for.

    A word beginning needs ``min_texts`` toxic texts, and at most
    ``max_entries`` are kept. Rows with a null text or another label are left
    out. If one label is missing, every score is the share of label 1.
    """
    stands_for = F.col(weight).cast("double") if weight else F.lit(1.0)
    rows = cut_lineage(labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"), stands_for.alias("weight"))
                       .filter(F.col("text").isNotNull() & F.col("label").isin(0, 1)))
    counts = dict(rows.groupBy("label").count().collect())
    if len(counts) < 2:
        return ToxicityModel({}, intercept=40.0 if 1 in counts else -40.0)
    insults = _weights(rows, "text", "label", min_texts, max_entries)
    points = cut_lineage(rows.select("label", "weight", clause_weights(F.col("text"), insults).alias("found")).select(
        "label", "weight", array_to_vector(F.array(*_features(F.col("found")))).alias("features")))
    fitted = LogisticRegression(weightCol="weight", regParam=1e-3).fit(points)
    return ToxicityModel(insults, [float(x) for x in fitted.coefficients], float(fitted.intercept))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score``, the probability of label 1, and what ``clause_weights`` tells of the text.

    A null text scores as an empty one does.
    """
    def scored(found: Column) -> Column:
        total = sum((c * f for c, f in zip(model.coefficients, _features(found))), F.lit(model.intercept))
        return F.struct((1 / (1 + F.exp(-total))).alias("score"), found["words"].alias("words"), found["clauses"].alias("clauses"))

    return F.transform(F.array(clause_weights(text, model.insults)), scored)[0]  # so that the text is read once


def sample_labels(labels: DataFrame, key: str, label: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of each value of ``label``, drawn by a hash of ``key``, with ``weight``: how many rows each stands for."""
    sizes = dict(labels.groupBy(label).count().collect()) if label in labels.columns else {}
    share = {k: min(1.0, max_rows / n) for k, n in sizes.items() if k is not None}
    draw = F.pmod(F.xxhash64(F.lit(7), key), F.lit(1_000_000)) / 1_000_000
    kept = F.coalesce(*[F.when(F.col(label) == k, F.lit(s)) for k, s in share.items()], F.lit(0.0))
    return labels.withColumn("weight", 1 / kept).filter(draw < kept).select(key, label, "weight")
