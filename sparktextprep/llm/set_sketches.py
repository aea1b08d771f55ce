"""Document fingerprints that tell how many paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup sketch: every distinct paragraph
digest is xor-ed into three of its cells. Subtracting two sketches leaves the
digests that only one version has; cells with a single digest are peeled off
one after another. If that gets stuck, the pair is tried again with a larger
sketch, whose cells are counted over the cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktextprep.session import cut_lineage

ROWS, WIDTH = 3, 8
CELLS = ROWS * WIDTH
PEELS = 8
#: Digests for each part of a larger sketch, on average, at its first try; each further try halves them.
PART_LOAD = 6
_CHECK = "16777215"  # the 24 low bits of a digest check its 40 high bits


def digests(text: str) -> str:
    """SQL for the distinct paragraph digests of ``text``; blank lines are none."""
    hashed = f"transform(filter(split({text}, '\\n'), x -> trim(x) <> ''), x -> xxhash64(x) & ~{_CHECK}L)"
    return f"array_distinct(transform({hashed}, x -> x | (xxhash64(x) & {_CHECK}L)))"


def _in_cell(x: str, cell: str, attempt: int) -> str:
    """SQL: digest ``x`` belongs to ``cell``; each attempt uses other bits of the digest."""
    return f"(shiftrightunsigned({x}, {61 - 9 * (attempt % 4)} - 3 * ({cell} div {WIDTH})) & {WIDTH - 1}) = {cell} % {WIDTH}"


def sketch(found: str) -> str:
    """SQL for the cells of the digests ``found``."""
    cells = (f"aggregate({found}, 0L, (a, x) -> a ^ if({_in_cell('x', str(c), 0)}, x, 0L))" for c in range(CELLS))
    return f"array({', '.join(cells)})"


def as_text(cells: str) -> str:
    """SQL: the sketch in hexadecimal digits."""
    return f"array_join(transform({cells}, x -> lpad(hex(x), 16, '0')), '')"


def peel(cells: str, attempt: int = 0) -> str:
    """SQL for the number of digests in the difference ``cells``, null if they can't all be told apart."""
    single = f"array_distinct(filter(s.cells, x -> x <> 0 and (xxhash64(x & ~{_CHECK}L) & {_CHECK}L) = (x & {_CHECK}L)))"
    rest = f"transform(s.cells, (c, i) -> aggregate(s.single, c, (a, x) -> a ^ if({_in_cell('x', 'i', attempt)}, x, 0L)))"
    none = "cast(array() as array<bigint>)"
    return (f"aggregate(sequence(1, {2 * PEELS}), struct({cells} as cells, {none} as single, 0 as n), "
            f"(s, k) -> if(k % 2 = 1, struct(s.cells as cells, {single} as single, s.n as n), "
            f"struct({rest} as cells, {none} as single, s.n + size(s.single) as n)), "
            f"s -> if(exists(s.cells, x -> x <> 0), null, s.n))")


def differences(pairs: DataFrame) -> DataFrame:
    """``pair`` and ``n``, the number of digests that only one of ``left`` and ``right`` has.

    ``pairs`` has a unique ``pair`` and two arrays of distinct digests. Every
    pair gets its number: those that a sketch can't tell are tried again in
    more parts, each a sketch of its own.
    """
    both = pairs.select("pair", F.concat("left", "right").alias("all"), F.expr(sketch("left")).alias("a"), F.expr(sketch("right")).alias("b"))
    tried = both.withColumn("cells", F.expr("zip_with(a, b, (x, y) -> x ^ y)"))
    done = cut_lineage(tried.select("pair", F.expr(peel("cells")).alias("n"), "all"))
    results, stuck, attempt = [done.select("pair", "n")], done.filter("n is null"), 0
    while not stuck.isEmpty():
        attempt += 1
        parts = F.greatest(F.ceil(F.size("all") * 2 ** (attempt - 1) / PART_LOAD), F.lit(1))
        dealt = (stuck.select("pair", "all", parts.alias("parts")).select("pair", "parts", F.explode("all").alias("x"))
                 .withColumn("part", F.pmod(F.xxhash64("x", F.lit(attempt)), F.col("parts"))))
        cells = [F.expr(f"bit_xor(if({_in_cell('x', str(c), attempt)}, x, 0L))") for c in range(CELLS)]
        peeled = dealt.groupBy("pair", "part").agg(F.array(*cells).alias("cells")).select("pair", F.expr(peel("cells", attempt)).alias("n"))
        whole = peeled.groupBy("pair").agg(F.when(F.count("n") == F.count("*"), F.sum("n")).cast("int").alias("n"))
        found = cut_lineage(whole)
        results.append(found)
        stuck = stuck.join(found.filter("n is null").select("pair"), "pair", "left_semi")
    return reduce(DataFrame.unionByName, results).filter("n is not null")


def likeness(left: Column, right: Column, differing: Column) -> Column:
    """Shared paragraphs among all, from the sizes of two sets and the number of members that differ; 1 for two empty ones."""
    both = left + right
    return F.when(both == 0, 1.0).otherwise((both - differing) / (both + differing))


def with_next_text(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``documents`` with ``next_text``, that of the next document by descending ``key``; the first follows the last.

    ``key`` is a whole number; nulls come last, and rows of one key follow by
    text. The keys are cut into ranges, one for each shuffle partition, and
    each range also gets a copy of the row that follows it.
    """
    at = F.coalesce(F.col(key).cast("long"), F.lit(-2 ** 63))
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = documents.select(F.percentile_approx(at, [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0] or []
    own = reduce(lambda a, b: a + b, [(at > c).cast("int") for c in sorted(set(cuts))], F.lit(0))
    tops = sorted(documents.groupBy(own.alias("range")).agg(F.max(at)).collect())
    follows = [F.when(at == top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    guest = F.coalesce(*follows, F.lit(None).cast("int"))
    places = F.filter(F.array(F.struct(own.alias("range"), F.lit(0).alias("guest")), F.struct(guest.alias("range"), F.lit(1).alias("guest"))),
                      lambda p: p["range"].isNotNull())
    order = Window.partitionBy("_p.range").orderBy(F.col("_p.guest"), F.col("_at").desc(), F.col(text))
    return (documents.select("*", at.alias("_at"), F.explode_outer(places).alias("_p"))
            .withColumn("next_text", F.lead(text).over(order)).filter("_p.guest = 0").drop("_p", "_at"))


def fingerprint_edits(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``fingerprint`` beside that of an edited version, whose second half comes from the next document.

    The last half of the code points (rounded down) is replaced by as many from
    the start of the next document. ``near_edited`` and ``near_next`` are the
    shares of paragraphs in common with the edited text and the next document.
    A null text is an empty one, and an empty table gives an empty result.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))"), F.substring("next_text", F.lit(1), half))
    docs = with_next_text(documents.select(F.col(key), F.coalesce(text, F.lit("")).alias("text")), key, "text")
    read = docs.select(key, F.length("text").cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    sets = cut_lineage(read.select(
        F.monotonically_increasing_id().alias("row"), key, "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        *[F.expr(digests(c)).alias(name) for c, name in (("text", "own"), ("edited", "changed"), ("next_text", "following"))]))
    pairs = [sets.select((F.col("row") * 2 + i).alias("pair"), F.col("own").alias("left"), F.col(c).alias("right"))
             for i, c in enumerate(("changed", "following"))]
    found = differences(pairs[0].unionByName(pairs[1]))
    counts = found.groupBy(F.floor(F.col("pair") / 2).alias("row")).agg(
        *[F.max(F.when(F.col("pair") % 2 == i, F.col("n"))).alias(name) for i, name in enumerate(("n_changed", "n_following"))])
    own = F.size("own")
    return sets.join(counts, "row").select(
        key, "n_chars", "edited_sha256", F.expr(as_text(sketch("own"))).alias("fingerprint"),
        F.expr(as_text(sketch("changed"))).alias("edited_fingerprint"),
        likeness(own, F.size("changed"), F.col("n_changed")).alias("near_edited"),
        likeness(own, F.size("following"), F.col("n_following")).alias("near_next"))
