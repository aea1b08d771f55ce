"""Each corpus operator against a plain version on small rows, with null, empty, repeated and tied ones. All texts are made up."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparktextprep.llm import (
    byte_bpe,
    language,
    licences,
    line_runs,
    near_duplicates,
    nearest,
    packing,
    preferences,
    set_sketches,
    sharding,
)
from sparktextprep.llm.fragments import read_spec

TEXTS = [None, "", "  ", "one two, three... four.", "ΑΣ it's ÉTÉ 12 a_b", "x<|endoftext|> y", "日本語 テスト", "a  b   c\n\n d", "word " * 3000]
DOCS = "doc_id long, text string"


def spec(name):
    return read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_shards_hold_equal_bytes_and_gapless_slots(spark):
    rnd = random.Random(1)
    rows = [(i, "same" * 50 if i % 3 == 0 else "x" * rnd.randint(0, 400)) for i in range(3000)] + [(5, None), (5, None), (None, "y")]
    docs = spark.createDataFrame(rows, DOCS).select(
        "doc_id", (sharding.text_bytes(F.col("text")) + 16).alias("size"), sharding.sort_key(F.col("text"), F.col("doc_id")).alias("key"))
    got = sharding.shard_rows(docs, 7).collect()
    assert len(got) == len(rows)
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * 416 + 0.002 * sum(sizes)
    for s in range(7):
        slots = sorted(r["slot"] for r in got if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert sharding.shard_rows(docs.limit(0), 7).count() == 0


def test_language_backs_off_to_character_runs(spark):
    rows = [("the cat sat with the other cats", "en"), ("die katze und der hund schlafen", "de")] * 4 + [(None, "en"), ("text", None)]
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), max_texts=50)
    asked = spark.createDataFrame([("the cat",), ("schlafende katzen",), (None,), ("12 !?",), ("",), ("the " * 50_000,)], "text string")
    got = [r[0] for r in asked.select(language.predict_language(F.col("text"), model)).collect()]
    assert [r["lang"] for r in got] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in got)


def plain_dedup(docs, min_words):
    """Every unit within a run of enough words that stands somewhere before goes, run by shortest run from each unit."""
    seqs = [(k, t, re.findall(r"(?:(?![.!?,;:] |\n).)*(?:[.!?,;:] |\n|$)", t or "")) for k, t in sorted(set(docs))]
    seen, gone = set(), {}
    for n, (_, _, units) in enumerate(seqs):
        full = [i for i, u in enumerate(units) if u.strip(" \n")]
        for x in range(len(full)):
            for y in range(x, len(full)):
                run = tuple(units[i].replace("\n", " ").strip(" ") for i in full[x:y + 1])
                if sum(len(u.split(" ")) for u in run) >= min_words:
                    if run in seen:
                        gone.setdefault(n, set()).update(range(full[x], full[y] + 1))
                    seen.add(run)
                    break
    return {k: ("".join(u for i, u in enumerate(units) if i not in gone.get(n, ())) if t is not None else None, len(gone.get(n, ())))
            for n, (k, t, units) in enumerate(seqs)}


@pytest.mark.parametrize("min_words", [1, 6, 20])
def test_later_copies_of_runs_go(spark, min_words):
    rnd = random.Random(min_words)
    parts = ["a", "b c\n", "d e f. ", "g h, ", "i j\n", "k", "\n", " ", "l. m n o p; "]
    docs = [(i, "".join(rnd.choice(parts) for _ in range(rnd.choice([0, 3, 9, 40])))) for i in range(25)] + [(50, None), (51, ""), (52, None)]
    rows = spark.createDataFrame([*docs, *docs[:3]], DOCS)
    got = line_runs.deduplicate_lines(rows, min_words=min_words).collect()
    want = plain_dedup(docs, min_words)
    assert len(got) == len(rows.collect())
    assert all((r["text"], r["removed_lines"]) == want[r["doc_id"]] for r in got)


def test_equal_runs_have_equal_names(spark):
    """One row for each run, whose name tells it from all others, and no text is cut twice."""
    rnd = random.Random(9)
    docs = [(i, [rnd.choice(["a", "b c", " ", "d e f g h i j k l"]) for _ in range(rnd.choice([0, 5, 60]))]) for i in range(60)]
    found = line_runs._named_runs(spark.createDataFrame(docs, "doc int, units array<string>"), 12)
    units = dict(docs)
    runs = {(tuple(u for u in units[r["doc"]][r["at"]:r["last"] + 1] if u != " "), r["name"]) for r in found.collect()}
    assert 50 < len(runs) == len({run for run, _ in runs}) == len({name for _, name in runs})
    assert all(len(" ".join(run).split()) >= 12 > len(" ".join(run[:-1]).split()) for run, _ in runs)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("octet_length(replace(") == 1


def test_passages_inside_longer_lines_go(spark):
    """A copied passage that starts and ends within a clause goes, but for the two cut clauses."""
    words = [f"w{i}" for i in range(50)]
    inner = " ".join(" ".join(words[i:i + 6]) + ", " for i in range(6, 42, 6)).replace("  ", " ")

    def around(name, head=" ".join(words[:6]), tail=" ".join(words[42:])):
        return f"{name} first. {name} then {head}, {inner}{tail} and {name}.\n{name} last."

    docs = [(1, around("a")), (2, around("b")), (None, "short"), (None, "other")]
    named = spark.createDataFrame([(k, t, "x", "y", 7, 8) for k, t in docs], DOCS + ", doc string, places string, row int, removed_lines int")
    got = line_runs.deduplicate_lines(named)
    assert got.columns == ["doc_id", "text", "doc", "places", "row", "removed_lines"]
    found = {r["doc_id"]: r for r in got.collect() if r["doc_id"]}
    assert found[1]["text"] == docs[0][1] and sorted(r["text"] for r in got.collect() if r["doc_id"] is None) == ["other", "short"]
    assert found[2]["text"] == docs[1][1].replace(inner, "") and found[2]["removed_lines"] == 6
    assert line_runs.deduplicate_lines(named.limit(0)).count() == 0


def test_fingerprints_count_differing_paragraphs(spark):
    rnd = random.Random(4)
    docs = [(i, "\n".join(f"line {rnd.randint(0, 60)}" for _ in range(rnd.choice([0, 1, 5, 80])))) for i in range(40)] + [(90, None)]
    got = {r["doc_id"]: r for r in set_sketches.fingerprint_edits(spark.createDataFrame(docs, DOCS)).collect()}
    ordered = sorted(((k, t or "") for k, t in docs), reverse=True)

    def alike(a, b):
        a, b = ({x for x in t.split("\n") if x.strip(" ")} for t in (a, b))
        return len(a & b) / len(a | b) if a | b else 1.0

    for i, (k, t) in enumerate(ordered):
        following, half = ordered[(i + 1) % len(ordered)][1], len(t) // 2
        assert got[k]["near_edited"] == pytest.approx(alike(t, t[:len(t) - half] + following[:half]))
        assert got[k]["near_next"] == pytest.approx(alike(t, following))
    assert len({r["fingerprint"] for r in got.values()}) == len({frozenset(t.split("\n")) for _, t in ordered})


def test_licence_places_and_expressions(spark):
    docs = spark.createDataFrame([
        ("Released under the MIT License; under the mit-license.",), (None,), ("under the mit licenses",),
        ("// SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0\ncode",)], "text string")
    got = [r[0] for r in docs.select(licences.scan_licences(F.col("text"), {"mit": "under the mit license"})).collect()]
    assert [[p["word"] for p in r["places"]] for r in got] == [[1, 5], [], [], []]
    assert [r["n_words"] for r in got][:3] == [9, 0, 4]
    assert got[3]["labels"] == ["apache-2.0", "gpl-2.0-only with classpath-exception-2.0", "mit"]
    assert got[3]["choices"] == ["(mit or apache-2.0) and gpl-2.0-only with classpath-exception-2.0"]


def test_licence_expressions_stay_whole():
    def choices(expression):
        found = licences.evaluate(expression)
        return found and list(found.within("or"))

    assert [choices(x) for x in ("", "and", "mit or (", "((mit))", "mit see below")] == [None, None, ["mit"], ["mit"], ["mit"]]
    assert choices("a or b and c or a") == ["a", "b and c"]
    assert choices("a and (b or c) or d with e") == ["a and (b or c)", "d with e"]
    pairs = [f"(a{i} or b{i})" for i in range(7)]  # 128 ways to choose
    assert choices(" and ".join(pairs)) == [" and ".join(pairs)]
    assert len(licences.evaluate(" and ".join(pairs)).names) == 14


def test_near_copies_share_a_class(spark):
    rnd = random.Random(2)
    base = [" ".join(f"w{rnd.randint(0, 5000)}" for _ in range(200)) for _ in range(6)]
    docs = [(i, t) for i, t in enumerate(base)] + [(10 + i, f"{t} and one more") for i, t in enumerate(base[:3])]
    docs += [(20, base[0]), (30, ""), (31, ""), (40, None), (41, None), (50, "short text"), (51, "Short, text!")]
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(docs, DOCS)).collect()}
    want = {k: k for k, _ in docs} | {10: 0, 11: 1, 12: 2, 20: 0, 31: 30, 51: 50}
    assert {k: r["class_id"] for k, r in got.items()} == want
    assert {k for k, r in got.items() if r["keep"]} == set(want.values())


def test_near_copies_are_told_from_few_documents_at_a_time(spark, monkeypatch):
    """Whole documents wait while Python reads their texts, so a batch must stay small."""

    def band_keys(text):
        @F.pandas_udf("array<long>")
        def by_size(texts: pd.Series) -> pd.Series:
            assert len(texts) <= 1000
            return pd.Series([None] * len(texts), dtype=object)
        return by_size(text)

    monkeypatch.setattr(near_duplicates, "band_keys", band_keys)
    docs = spark.range(0, 2500, 1, 1).selectExpr("id as doc_id", "concat('text ', id) as text")
    assert near_duplicates.near_duplicate_classes(docs).filter("keep").count() == 2500


def test_copies_far_from_their_groups_leaders_are_linked(spark):
    """Many texts at a similarity of about 0.7, each with one close copy: every copy finds its own text."""
    docs = []
    for i in range(150):
        own = [f"x{i}n{j}" for j in range(40)]
        words = [f"w{j}" for j in range(200)] + own
        docs += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words + ["end"]))]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(300)}


def test_every_pair_of_a_bucket_is_compared(spark):
    """Forty pairs of copies in a single bucket: few of them are among its first leaders."""
    rnd = random.Random(3)
    base = [" ".join(f"w{rnd.randint(0, 5000)}" for _ in range(60)) for _ in range(40)]
    full = spark.createDataFrame([(i, f"{base[i % 40]}{' more' * (i // 40)}") for i in range(80)], "node long, text string")
    keyed = full.select("node", F.col("node").alias("root"), F.lit(7).cast("long").alias("bucket"))
    pairs = near_duplicates._candidates(keyed)
    got = near_duplicates._classes(full, full, keyed, pairs, 0.8).collect()
    assert {r["node"]: r["root"] for r in got} == {i: i % 40 for i in range(80)}


def test_texts_just_below_the_limit_are_not_all_compared(spark):
    """Three hundred texts share four fifths of their words, and two have a copy: pairs do not grow with the group's square."""
    texts = [" ".join([f"w{j}" for j in range(160)] + [f"x{i}n{j}" for j in range(40)]) for i in range(300)]
    texts += [texts[0] + " end", texts[7] + " end"]
    rows = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "node long, root long, text string")
    found = {(r["a"], r["b"]) for r in near_duplicates._rare_shingle_pairs(rows, 0.8).collect()}
    assert {(0, 300), (7, 301)} <= found and len(found) < 600


def test_rare_shingles_find_every_similar_pair(spark):
    rnd = random.Random(5)
    base = [f"w{rnd.randint(0, 60)}" for _ in range(120)]
    texts = [" ".join(f"y{rnd.randint(0, 9)}" if rnd.random() < 0.01 else w for w in base[:rnd.randint(95, 120)]) + " la" * rnd.randint(0, 12)
             for _ in range(120)]
    rows = spark.createDataFrame([(i, i % 50, t) for i, t in enumerate(texts)], "node long, root long, text string")
    both = rows.toDF("a", "root_a", "left").join(rows.toDF("b", "root_b", "right"), F.expr("a < b and root_a <> root_b"))
    want = {(r["a"], r["b"]) for r in both.filter(near_duplicates.similarity(F.col("left"), F.col("right")) >= 0.8).select("a", "b").collect()}
    found = {(r["a"], r["b"]) for r in near_duplicates._rare_shingle_pairs(rows, 0.8).collect()}
    assert len(want) > 50 and want <= found


def test_signatures_agree_as_often_as_weighted_sets_do():
    rng = np.random.default_rng(1)
    element, weight = rng.integers(0, 2 ** 62, 300).astype(np.uint64), rng.integers(1, 6, 300)
    other = np.where(rng.random(300) < 0.3, rng.integers(1, 9, 300), weight)
    a, b = near_duplicates.dart_signatures([(element, weight), (element, other)], 2048)
    assert (a == b).mean() == pytest.approx(np.minimum(weight, other).sum() / np.maximum(weight, other).sum(), abs=0.05)


def test_preference_pairs_share_their_prompt(spark):
    turns = "array<struct<role:string,text:string>>"
    ask, good, bad = ("user", "hi"), ("assistant", "hello"), ("assistant", None)
    rows = [(1, [ask, good], [ask, bad]), (2, [ask], [ask, good]), (3, [ask, good], [ask, good]), (4, None, [ask])]
    got = preferences.format_preferences(spark.createDataFrame(rows, f"id int, chosen {turns}, rejected {turns}")).orderBy("id").collect()
    assert [r["shared_turns"] for r in got] == [1, 1, 2, 0]
    assert got[0]["prompt"] == "<|im_start|>user\nhi<|im_end|>\n"
    assert [[c["learn"] for c in r["rejected_completion"]] for r in got] == [[True], [True], [], [False]]


def test_byte_ids_equal_the_library_and_decode_back(spark):
    from tokenizers import Tokenizer

    told = spec("byte_bpe_50k.json")
    ids = spark.createDataFrame([(t,) for t in TEXTS], "text string").select(byte_bpe.encode_bytes(F.col("text"), told).alias("ids"))
    got = ids.select("ids", byte_bpe.decode_bytes(F.col("ids"), told)).collect()
    library = Tokenizer.from_str(told)
    for text, (found, decoded) in zip(TEXTS, got):
        assert np.frombuffer(found, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")


def test_nearest_finds_what_brute_force_finds(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((400, 12)).round(3)
    x[100:150] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12)]
    got = nearest.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 5).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 50):
        score = (unit @ unit[q]).round(12)
        score[q] = -2
        want = np.lexsort((np.arange(400), -score))[:5].tolist()
        found = [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q]
        assert len(found) == 5
        hits += len(set(found) & set(want))
    assert hits >= 0.9 * 40


def test_packed_pieces_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    told = spec("word_bpe_49k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS * 3)), DOCS)
    encoded = docs.select("doc_id", packing.encode_words(F.col("text"), told, 0).alias("ids"))
    pieces = packing.cut_pieces(encoded, "ids", 64).withColumn("crc", F.crc32("ids"))
    got = packing.pack_pieces(pieces.drop("ids"), ["doc_id", "piece"], 64).collect()
    library = Tokenizer.from_str(told)
    for k, text in enumerate(TEXTS * 3):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r["piece"], r["start"], r["length"], r["crc"]) for r in got if r["doc_id"] == k)
        assert own == [(i, s, len(ids[s:s + 64]), zlib.crc32(ids[s:s + 64].tobytes())) for i, s in enumerate(range(0, len(ids), 64))]
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == np.cumsum([0] + [n for _, n in places[:-1]]).tolist()
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in got) // 64) + 1


def test_texts_are_encoded_once_before_they_are_cut(spark):
    encoded_texts = spark.sparkContext.accumulator(0)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoded_texts.add(len(texts))
        return texts.map(lambda t: t and t.encode("utf-32-le"))

    docs = spark.createDataFrame([(1, "abcde"), (2, "ab"), (3, ""), (4, None)], "doc_id long, text string")
    pieces = packing.cut_pieces(docs.select("doc_id", encode("text").alias("ids")), "ids", 2).collect()
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"]) for r in pieces) == [(1, 0, 0, 2), (1, 1, 2, 2), (1, 2, 4, 1), (2, 0, 0, 2)]
    assert encoded_texts.value == 4
