"""Near-duplicate documents by weighted MinHash with darts.

A text is its five-word shingles, weighted by how often they occur. Hashed
darts fall on every shingle at a steady rate, over a region as wide as its
weight; the earliest dart of each signature coordinate is kept. Two texts
agree in a coordinate with the probability of their weighted Jaccard
similarity. Bands of coordinates bring candidates together, whose similarity
is then computed exactly, and linked texts form a class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktextprep.llm.fragments import small_batches
from sparktextprep.llm.worker import keep_nothing
from sparktextprep.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 16 bands of 4 find a pair of similarity 0.8 with probability 0.9998.
BANDS, BAND_ROWS = 16, 4
#: Members of a band's bucket that every other member is compared with at first.
LEADERS = 4
#: Step of the text sizes that are looked up together.
SIZE_STEP = 1.02
#: Bits that tell of two texts how many shingles they differ in at least.
PARITY_BITS = 512

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Shingle hashes and counts of a text.

    A word's hash is the sum of its letters' numbers, each times a power of
    ``BASE`` for its place. Running sums over the whole text give all words at
    once; multiplying by the inverse power moves each word to place 0.
    """

    BASE = 0xD6E8FEB86659FD93

    def __init__(self):
        # ASCII letters regardless of case, digits and all bytes of other letters; 0 stands between words.
        lower = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
        inside = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
        with np.errstate(over="ignore"):
            self.numbers = np.where(inside, _mix(lower * _ODD), np.uint64(0))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, size: int) -> None:
        if len(self.powers) < size:
            steps = np.ones((2, max(size, 2 * len(self.powers))), np.uint64)
            steps[0, 1:], steps[1, 1:] = self.BASE, pow(self.BASE, -1, 2 ** 64)
            self.powers, self.inverses = np.multiply.accumulate(steps, axis=1)

    def word_hashes(self, text: str) -> np.ndarray:
        letters = self.numbers[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
        self._reach(len(letters))
        edges = np.flatnonzero(np.diff(letters != 0, prepend=False, append=False))
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(letters * self.powers[:len(letters)], out=sums[1:])
        return _mix((sums[edges[1::2]] - sums[edges[::2]]) * self.inverses[edges[::2]])

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Texts of fewer than five words are one shingle; without any word there is none."""
        words = self.word_hashes(text)
        width = min(SHINGLE_WORDS, len(words))
        if not width:
            return words, np.zeros(0, np.int64)
        runs = np.zeros(len(words) - width + 1, np.uint64)
        for i in range(width):
            runs = runs * _ODD + words[i:len(words) - width + 1 + i]
        return np.unique(_mix(runs), return_counts=True)


def dart_signatures(sets: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """A signature of ``size`` hashes for each non-empty weighted set of (elements, whole weights).

    Darts fall on an element in order of rank, each in a random coordinate and
    at a random height; those above the element's weight miss. Heights are cut
    into regions [0, 1), [1, 2), [2, 4), ..., so that sets of other weights see
    the same darts. Ranks go far enough to fill nearly every signature; a set
    with an empty coordinate is thrown at again, twice as far.
    """
    signatures = np.zeros((len(sets), size), np.uint64)
    missing = np.arange(len(sets))
    reach = np.log(size) + 4
    while len(missing):
        found, full = _throw([sets[i] for i in missing], size, reach)
        signatures[missing[full]] = found[full]
        missing, reach = missing[~full], reach * 2
    return signatures


def _throw(sets: list[tuple[np.ndarray, np.ndarray]], size: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
    owner = np.repeat(np.arange(len(sets)), [len(e) for e, _ in sets])
    element, weight = (np.concatenate(x) for x in zip(*sets))
    horizon = (reach / np.array([w.sum() for _, w in sets]))[owner]
    slots, ranks, darts = [], [], []
    low, width = 0.0, 1.0
    with np.errstate(over="ignore"):
        while len(element):
            seed = _mix(element + _ODD * np.uint64(int(low) + 1))
            at = np.zeros(len(seed))
            own, top, end = owner, weight, horizon
            while len(seed):
                seed = _mix(seed + _ODD)
                at = at - np.log(((seed >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / (size * width)
                near = at < end
                seed, at, own, top, end = seed[near], at[near], own[near], top[near], end[near]
                place = _mix(seed ^ _ODD)
                hit = low + width * ((place >> np.uint64(32)) * 2.0 ** -32) < top
                slots.append(own[hit] * size + (place[hit] & np.uint64(0xFFFFFFFF)).astype(np.int64) % size)
                ranks.append(at[hit])
                darts.append(seed[hit])
            low, width = low + width, max(1.0, low + width)
            taller = weight > low
            element, weight, owner, horizon = element[taller], weight[taller], owner[taller], horizon[taller]
    slot, rank, dart = np.concatenate(slots), np.concatenate(ranks), np.concatenate(darts)
    earliest = np.full(len(sets) * size, np.inf)
    np.minimum.at(earliest, slot, rank)
    first = rank == earliest[slot]
    found = np.zeros(len(sets) * size, np.uint64)
    found[slot[first]] = dart[first]
    return found.reshape(-1, size), np.isfinite(earliest).reshape(-1, size).all(axis=1)


def band_keys(text: Column, bands: int = BANDS, rows: int = BAND_ROWS) -> Column:
    """One hash per band of the text's signature; null for a text without words."""

    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        keep_nothing()
        shingles = Shingler()
        for texts in batches:
            out: list[np.ndarray | None] = [None] * len(texts)
            for start in range(0, len(texts), 500):
                sets = [shingles(t or "") for t in texts.iloc[start:start + 500]]
                filled = [i for i, (e, _) in enumerate(sets) if len(e)]
                signatures = dart_signatures([sets[i] for i in filled], bands * rows).reshape(-1, bands, rows)
                with np.errstate(over="ignore"):
                    joined = np.zeros(signatures.shape[:2], np.uint64)
                    for i in range(rows):
                        joined = _mix(joined * _ODD + signatures[:, :, i])
                for i, own in zip(filled, joined.view(np.int64)):
                    out[start + i] = own
            yield pd.Series(out, dtype=object)

    return keys(text)


def similarity(left: Column, right: Column) -> Column:
    """Exact weighted Jaccard similarity of the shingle counts of two texts, 0 if neither has a word."""

    @F.pandas_udf("double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        keep_nothing()
        shingles = Shingler()
        for lefts, rights in batches:
            out, last = [], [("", shingles(""))] * 2  # a text often meets several others in turn
            for pair in zip(lefts, rights):
                last = [known if known[0] == t else (t, shingles(t)) for known, t in zip(last, pair)]
                (x, n), (y, m) = last[0][1], last[1][1]
                _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                shared = np.minimum(n[i], m[j]).sum()
                out.append(shared / max(n.sum() + m.sum() - shared, 1))
            yield pd.Series(out, dtype=float)

    return compare(left, right)


def shingle_places(text: Column) -> Column:
    """``own``, a hash for every shingle of the text, and ``parity``, whether an odd number of them falls on each of ``PARITY_BITS``.

    The second, third, ... place of a shingle has a hash of its own.
    """

    @F.pandas_udf("own array<long>, parity array<long>")
    def places(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        keep_nothing()
        shingles = Shingler()
        for texts in batches:
            own, parity = [], []
            for t in texts:
                element, count = shingles(t or "")
                nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                with np.errstate(over="ignore"):
                    hashes = _mix(np.repeat(element, count) + _ODD * nth.astype(np.uint64))
                own.append(hashes.view(np.int64))
                odd = np.bincount((hashes % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) % 2
                parity.append(np.packbits(odd.astype(bool)).view(np.int64))
            yield pd.DataFrame({"own": own, "parity": parity})

    return places(text)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any path of ``links`` (``a``, ``b``).

    Every round hands the smallest root to all neighbours and then follows
    roots to their own roots, so long chains shorten quickly.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))  # a union would compute the links twice
    both = cut_lineage(links.select(F.explode(ways).alias("way")).select("way.a", "way.b").distinct())
    roots = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("root")))
    while True:
        of_neighbour = roots.select(F.col("node").alias("b"), "root")
        offered = both.join(of_neighbour, "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("offered"))
        nearer = roots.join(offered, "node").select("node", F.col("root").alias("old"), F.least("root", "offered").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        jumped = cut_lineage(nearer.join(above, "root").select("node", "old", F.least("root", "above").alias("root")))
        if jumped.filter("root <> old").isEmpty():
            return jumped.select("node", "root")
        roots = jumped.select("node", "root")


def _as_pairs(met: DataFrame, one: str, other: str) -> DataFrame:
    """The distinct pairs of two columns of ``node`` and ``root``, the smaller node first, and how many times each ``met``."""
    pairs = met.groupBy(F.least(one, other).alias("x"), F.greatest(one, other).alias("y")).agg(F.count("*").alias("times"))
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"),
                        F.col("x.root").alias("root_a"), F.col("y.root").alias("root_b"), "times")


def _candidates(keyed: DataFrame) -> DataFrame:
    """Pairs of nodes ``a`` < ``b`` of different roots, with ``root_a`` and ``root_b``, from buckets: each member with the leaders.

    ``keyed`` has ``node``, its ``root`` and a ``bucket``. Leaders come first
    in a few fixed random orders of all nodes. A group of very many near
    copies so has about the same leaders in every band, and its members meet
    those alone.
    """
    firsts = [F.min(F.struct(F.xxhash64("node", F.lit(i)), F.struct("node", "root").alias("who"))).getField("who")
              for i in range(LEADERS)]
    buckets = (keyed.groupBy("bucket").agg(F.count("*").alias("n"), F.array(*firsts).alias("leaders"))
               .filter("n > 1").select("bucket", F.array_distinct("leaders").alias("leaders")))
    met = (keyed.join(buckets, "bucket").select(F.struct("node", "root").alias("member"), F.explode("leaders").alias("leader"))
           .filter("member.root <> leader.root"))
    return _as_pairs(met, "member", "leader")


def _mixed_nodes(keyed: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the members of buckets that hold more than one of ``classes`` (``node``, ``root``)."""
    held = keyed.select("node", "bucket").join(classes, "node")
    mixed = held.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    return held.join(mixed.select("bucket"), "bucket").select("node", "root").distinct()


def _rare_shingle_pairs(texts: DataFrame, least: float) -> DataFrame:
    """Pairs as in ``_candidates`` of ``texts`` (``node``, ``root``, ``text``), among them all of a similarity of at least ``least``.

    Texts of n and m shingles are that alike if they share
    ``least / (1 + least) * (n + m)``. All shingles have one order, the rare
    ones first. From the first shingle that two texts share, each must have
    that many left which another class holds too. So only a text's rarest
    shingles are looked up, and a text with many of its own meets nobody,
    however many others hold the rest of it. Parities tell most other pairs
    that differ in too many shingles.
    """
    sets = cut_lineage(texts.select("node", "root", shingle_places(F.col("text")).alias("places")).select("node", "root", "places.*"))
    each = sets.select("node", "root", "parity", F.size("own").alias("n"), F.explode("own").alias("shingle"))
    held = (each.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("root").alias("low"), F.max("root").alias("high"))
            .filter("low <> high").select("shingle", "texts"))
    left = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("shingle")))
    share = least / (1 + least) * (1 - 1e-9)  # rounding must not lose a pair
    rare = each.join(held, "shingle").withColumn("left", left).filter(F.col("left") >= share * (1 + least) * F.col("n"))

    # The larger text of a pair looks for the sizes that it can be alike to, the smaller one waits at its own.
    def step(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(SIZE_STEP))

    largest = F.least(F.col("n"), F.col("left") / share - F.col("n"))
    smallest = F.least(largest, F.col("n") * least * (1 - 1e-9))
    roles = F.concat(F.transform(F.sequence(step(smallest), step(largest)), lambda s: F.struct(s.alias("step"), F.lit(True).alias("larger"))),
                     F.when(F.col("left") >= 2 * share * F.col("n"), F.array(F.struct(step(F.col("n")).alias("step"), F.lit(False).alias("larger"))))
                     .otherwise(F.array()))
    placed = cut_lineage(rare.select("node", "root", "parity", "n", "left", "shingle", F.explode(roles).alias("role"))
                         .select("node", "root", "parity", "n", "left", F.xxhash64("shingle", "role.step").alias("place"), "role.larger"))

    # Members of a place's main class never meet each other: others meet all, and the main class meets others.
    main = (placed.groupBy("place", "root").agg(F.count("*").alias("members"), F.max("larger").alias("larger"), F.min("larger").alias("smaller"))
            .groupBy("place").agg(F.max_by("root", F.struct("members", "root")).alias("main"), F.count("*").alias("classes"),
                                  F.max("larger").alias("larger"), F.min("smaller").alias("smaller"))
            .filter("classes > 1 and larger and not smaller").select("place", "main"))
    met = placed.join(main, "place").withColumn("is_main", F.col("root") == F.col("main"))
    who = F.struct("node", "root").alias("who")
    larger = met.filter("larger").select("place", F.col("is_main").alias("turn"), who, "n", "left", "parity")
    turns = F.when(F.col("is_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    smaller = met.filter("not larger").select("place", F.explode(turns).alias("turn"), F.struct("node", "root").alias("other"),
                                              F.col("n").alias("m"), F.col("left").alias("other_left"), F.col("parity").alias("other_parity"))
    differing = F.aggregate(F.zip_with("parity", "other_parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    fits = ((F.struct("m", "other.node") < F.struct("n", "who.node")) & (F.col("who.root") != F.col("other.root"))
            & (F.least("left", "other_left") >= share * (F.col("n") + F.col("m")))
            & (differing <= (1 - 2 * share) * (F.col("n") + F.col("m"))))
    return _as_pairs(larger.join(smaller, ["place", "turn"]).filter(fits), "who", "other")


def _alike(pairs: DataFrame, full: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` whose texts in ``full`` (``node``, ``text``) have a similarity of at least ``least``."""
    compared = (pairs.join(full.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
                .join(full.select(F.col("node").alias("b"), F.col("text").alias("right")), "b"))
    return compared.filter(similarity(F.col("left"), F.col("right")) >= least).drop("left", "right")


def _joined(classes: DataFrame, pairs: DataFrame, full: DataFrame, least: float) -> DataFrame:
    """``classes`` after those with a similar pair among ``pairs`` have become one."""
    joined = components(_alike(pairs, full, least).select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    return cut_lineage(classes.join(joined.toDF("root", "final"), "root", "left").select("node", F.coalesce("final", "root").alias("root")))


def _classes(texts: DataFrame, full: DataFrame, keyed: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """``node`` and ``root`` of all ``texts``: any two that share a bucket are of one class or were compared.

    ``pairs`` come first and join most classes. Texts whose buckets still hold
    several classes are then compared wherever their shingles allow a link:
    first the pair of each two classes that met most often, and then all
    others whose classes are still apart.
    """
    roots = components(_alike(pairs, full, least))
    classes = cut_lineage(texts.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root")))
    apart = _rare_shingle_pairs(_mixed_nodes(keyed, classes).join(full, "node"), least)
    apart = cut_lineage(apart.join(pairs, ["a", "b"], "left_anti"))
    likely = apart.groupBy("root_a", "root_b").agg(F.max_by(F.struct("a", "b"), F.struct("times", "a", "b")).alias("pair"))
    likely = cut_lineage(likely.select("pair.a", "pair.b", "root_a", "root_b"))
    classes = _joined(classes, likely, full, least)
    rest = (apart.select("a", "b").join(likely, ["a", "b"], "left_anti")
            .join(classes.select(F.col("node").alias("a"), F.col("root").alias("root_a")), "a")
            .join(classes.select(F.col("node").alias("b"), F.col("root").alias("root_b")), "b").filter("root_a <> root_b"))
    return _joined(classes, cut_lineage(rest), full, least)


def near_duplicate_classes(documents: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``key``, ``class_id`` and ``keep`` of every row: texts linked by a similarity of at least ``least`` are one class.

    Every link between texts that agree in a band is found; two texts of
    similarity 0.8 agree in none with a probability of 0.0002.
    ``class_id`` is the smallest key of the class, and ``keep`` is true for
    the row of that key. Equal texts always share a class, empty ones too. A
    null text is in a class of its own, named by its key. Rows that repeat a
    key and its text get the same answer.
    """
    both = F.struct(F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), text).alias("y"))
    with small_batches(documents.sparkSession):  # whole documents wait in memory while Python reads their texts
        rows = cut_lineage(documents.select(F.col(key).alias("_key"), F.when(F.col(text).isNotNull(), both).alias("same"),
                                            band_keys(F.col(text)).alias("bands")))
        firsts = rows.filter("same is not null").groupBy("same").agg(F.min("_key").alias("first"), F.first("bands").alias("bands"))
        texts = cut_lineage(firsts.select(F.monotonically_increasing_id().alias("node"), "same", "first", "bands"))
        keyed = texts.select("node", F.posexplode("bands")).select("node", F.col("node").alias("root"), F.xxhash64("pos", "col").alias("bucket"))
        pairs = cut_lineage(_candidates(keyed))
        involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = texts.select("node", "same", "first").join(involved, "node")
        read = documents.select(both.alias("_same"), F.col(key).alias("_key"), F.col(text).alias("text"))
        one_copy = (F.col("_same") == F.col("same")) & F.col("_key").eqNullSafe(F.col("first"))
        full = cut_lineage(read.join(wanted, one_copy).select("node", "text").dropDuplicates(["node"]))
        classes = _classes(texts, full, keyed, pairs, least)
    grouped = texts.join(classes, "node").select("same", "first", "root")
    named = grouped.join(grouped.groupBy("root").agg(F.min("first").alias("class_id")), "root").select("same", "class_id")
    return rows.select("_key", "same").join(named, "same", "left").select(
        F.col("_key").alias(key), F.coalesce("class_id", "_key").alias("class_id"),
        (F.col("same").isNull() | F.col("_key").eqNullSafe(F.col("class_id"))).alias("keep"))
