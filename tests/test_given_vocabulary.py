"""Inputs in a given vocabulary against a plain tokenizer, on the tables and on made-up odd texts."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from sparktextprep.functions.text import basic_tokens
from sparktextprep.operators import pieces
from sparktextprep.plans import corpus_jobs, pretrained_jobs
from .conftest import data_dir

IDEOGRAPHS = ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x2FA1F))


def plain_tokens(text):
    found, open_ = [], False
    for c in unicodedata.normalize("NFD", text.lower()):
        if unicodedata.category(c) == "Mn":
            continue
        alone = any(a <= ord(c) <= b for a, b in IDEOGRAPHS) or unicodedata.category(c)[0] == "P" or c in "$+<=>^`|~"
        if c.isspace() or alone:
            found += [c] * alone
            open_ = False
        else:
            found = [*found[:-1], found[-1] + c] if open_ else [*found, c]
            open_ = True
    return found


def plain_ids(text, vocabulary):
    ids = []
    for token in plain_tokens(text or ""):
        own, at = [], 0
        while at < len(token) <= 100:
            fits = [e for e in range(at + 1, len(token) + 1) if ("##" * (at > 0)) + token[at:e] in vocabulary]
            if not fits:
                break
            own.append(vocabulary[("##" * (at > 0)) + token[at:fits[-1]]])
            at = fits[-1]
        ids += own if at == len(token) else [100]
    return ids


@pytest.fixture(scope="module")
def vocabulary():
    return dict(duckdb.sql(f"select piece, token_id from '{data_dir()}/vocab_pieces.parquet'").fetchall())


ODD = ["한국어 각 text", "ÉTÉ naïve ﬁn", "a" * 100 + " " + "a" * 101, "##ab ab##", "日本go, x+1\x1cy　z", "", "  ", "ো ̈́", None]


def test_tokens_of_odd_texts(spark):
    got = spark.createDataFrame([(t,) for t in ODD], "t string").select(basic_tokens(F.col("t"))).collect()
    assert [r[0] for r in got] == [None if t is None else plain_tokens(t) for t in ODD]


def test_longest_pieces_win(spark):
    rows = [("ab", 7), ("a", 5), ("##b", 6), ("##bc", 9), ("##c", 8), ("ab", 3), (None, 1), ("#", 11)]
    known = pieces.load_pieces(spark.createDataFrame(rows, "piece string, token_id long"))
    texts = [["abc", "abbc", "b", "a"], ["##b", "#"], [], None]
    asked = spark.createDataFrame([(t,) for t in texts], "tokens array<string>")
    assert [r[0] for r in asked.select(pieces.piece_ids(F.col("tokens"), known)).collect()] == [
        [3, 8, 3, 9, 100, 5], [100, 11], [], None]
    assert [r[0] for r in asked.select(pieces.piece_ids(F.col("tokens"), known, F.lit(3))).collect()] == [[3, 8, 3], [100, 11], [], None]


def test_blocks_follow_the_lines_of_each_split(spark, vocabulary):
    split = {r["line_id"]: r["split"] for r in corpus_jobs.hold_out_split(spark, data_dir()).collect()}
    lines = duckdb.sql(f"""select corpus, line_id, text, max_seq_length from '{data_dir()}/corpus_lines.parquet' l
        join '{data_dir()}/datasets.parquet' d on d.dataset = l.corpus order by corpus, file_name, line_no, line_id""").fetchall()
    by_split, want = defaultdict(list), {}
    for corpus, line, text, length in lines:
        by_split[corpus, split[line], length].append([101, *plain_ids(text, vocabulary), 102])
    for (corpus, name, length), own in by_split.items():
        for batch in range(0, len(own), 1000):
            ids = [i for line in own[batch:batch + 1000] for i in line]
            for block in range(len(ids) // length):
                want[corpus, name, batch // 1000, block] = ids[block * length:(block + 1) * length]
    got = pretrained_jobs.pretrain_prepare(spark, data_dir()).collect()
    assert {tuple(r)[:4]: r["input_ids"] for r in got} == want and len(got) == len(want)
    assert all(r["special_tokens_mask"] == [int(i in (101, 102)) for i in r["input_ids"]] for r in got)


def test_written_rows_are_checked_for_unknown_ids(spark, scratch_dir):
    out = f"{scratch_dir}/given"
    pretrained_jobs.write_given_vocabulary(spark, data_dir(), out)
    assert {re.split("[=]", c)[0] for c in spark.read.parquet(f"{out}/blocks").columns} >= {"corpus", "split", "input_ids"}
    rows = spark.createDataFrame([("a", [101, 100, 5, 102, 0, 0]), ("b", [101, 5, 102, 0, 0, 0])], "dataset string, input_ids array<long>")
    report = {r["dataset"]: (r["n_ids"], r["n_unknown"], r["passes"]) for r in pretrained_jobs.unknown_share(rows, "dataset").collect()}
    assert report == {"a": (4, 1, False), "b": (3, 0, True)}
