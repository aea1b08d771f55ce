"""Line deduplication by a suffix array over the ids of the documents' lines and clauses.

Lines are cut at clause ends, and every unit has an id, the hash of its words.
A document is a sequence of ids. Prefix doubling names the suffixes: by one
unit, then by two, four, eight, ..., each name made from two names of half the
length. Names are hashes, so every document doubles on its own, wherever it
lies. They tell for each unit the shortest suffix start of enough words; a
single exchange brings equal ones together. Those form an interval of the
suffix array with a long enough common prefix. The first place of an interval
stays, later copies are deleted.

A passage may begin and end within a clause, and what remains between two
clause ends is shorter than the passage. ``MIN_WORDS`` leaves room for that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktextprep.session import cut_lineage

#: Passages of 50 words hold at least about this many in whole clauses. Runs are deleted from here on.
MIN_WORDS = 35
#: Units end after a line break, or a sign that ends a clause and the space behind it. None of these overlap.
UNIT_ENDS = [". ", "! ", "? ", ", ", "; ", ": ", "\n", "。", "！", "？"]
_CUT = "\x01"


def _units(text: Column) -> Column:
    """The text's clauses with their ends; joined, they are the text again."""
    return F.split(reduce(lambda cut, end: F.replace(cut, F.lit(end), F.lit(end + _CUT)), UNIT_ENDS, text), _CUT)


def _named_runs(documents: DataFrame, min_words: int) -> DataFrame:
    """``doc``, ``at``, ``last`` and ``name``: for each unit of ``units``, the shortest run from it of ``min_words`` words or more.

    A run is told by its first and last place and its name. Blank units are
    passed over. Level k names the 2 ** k units from each place. The two names
    of the largest level that fits, at the run's start and at its end, cover it.
    """
    bare = "transform(units, u -> trim(replace(u, '\n', ' ')))"
    told = "struct(i AS at, octet_length(u) - octet_length(replace(u, ' ', '')) + 1 AS words, xxhash64(u) AS name, u = '' AS blank)"
    found = documents.select("doc", F.expr(f"filter(transform({bare}, (u, i) -> {told}), x -> NOT x.blank)").alias("units"))
    found = found.select("doc", F.col("units.at").alias("places"), F.col("units.name").alias("level0"),
                         F.expr("flatten(transform(units, (u, i) -> array_repeat(i, u.words)))").alias("unit_of_word"))
    name, level = "get(level0, first)", 0
    while 2 ** (level + 1) <= min_words:  # no run needs more units than words
        half = f"slice(level{level}, {2 ** level + 1}, size(level{level}))"
        found = found.withColumn(f"level{level + 1}", F.expr(f"zip_with(level{level}, {half}, (x, y) -> xxhash64(x, y))"))
        level += 1
        both = f"xxhash64(final - first, get(level{level}, first), get(level{level}, final - {2 ** level - 1}))"
        name = f"if(final - first < {2 ** level - 1}, {name}, {both})"
    # Outer, and -1 for no place: a test for null would be made ahead of the explode and cut all texts twice.
    words = found.select("*", F.posexplode_outer("unit_of_word").alias("word", "first"))
    runs = (words.filter("word = 0 OR get(unit_of_word, word - 1) < first")
            .withColumn("final", F.expr(f"coalesce(get(unit_of_word, word + {min_words - 1}), -1)")).filter("final >= 0"))
    return runs.selectExpr("doc", "get(places, first) AS at", "get(places, final) AS last", f"{name} AS name")


def repeated_units(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc`` and ``places``, the ascending places of its ``units`` that lie within a later copy; documents without any are left out.

    Copies are ordered by ``doc``, then place. A run's name is a 64-bit hash.
    """
    runs = cut_lineage(_named_runs(documents, min_words))
    repeated = runs.groupBy("name").count().filter("count > 1").select("name")
    places = cut_lineage(runs.join(repeated, "name"))
    firsts = places.groupBy("name").agg(F.min(F.struct("doc", "at")).alias("first"))
    later = places.join(firsts, "name").filter(F.struct("doc", "at") != F.col("first"))
    covered = F.flatten(F.transform(F.collect_list(F.struct("at", "last")), lambda r: F.sequence(r["at"], r["last"])))
    return later.groupBy("doc").agg(F.array_sort(F.array_distinct(covered)).alias("places"))


def deduplicate_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without the later copies of repeated passages, and ``removed_lines``, the number of units each has lost.

    A copy is a run of whole lines and clauses with at least ``min_words``
    words. The first one, by ``key``, then place, stays. Null keys come first.
    What remains of a text stays as it is, an empty text if nothing does. Null
    texts stay null. Rows that repeat key and text are one document and get
    one result. Other columns are kept, whatever their names; only an earlier
    ``removed_lines`` is replaced.
    """
    doc = F.struct(F.col(key).alias("key"), F.hash(text).alias("text"))  # the hash tells texts of a repeated key apart
    texts = documents.select(doc.alias("doc"), F.col(text).alias("text")).filter("text is not null")
    found = repeated_units(texts.select("doc", _units(F.col("text")).alias("units")), min_words)
    rows = documents.select(F.struct(*documents.columns).alias("row"), doc.alias("doc")).join(found, "doc", "left")
    rest = F.transform(F.array(_units(F.col("row")[text])), lambda units: F.array_join(F.transform(  # so that the text is cut once
        F.array_except(F.sequence(F.lit(0), F.size(units) - 1), F.col("places")), lambda i: units[i]), ""))[0]
    kept = F.when(F.col("places").isNull(), F.col("row")[text]).otherwise(rest)
    return rows.select(*[kept.alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns if c != "removed_lines"],
                       F.coalesce(F.size("places"), F.lit(0)).alias("removed_lines"))
