"""Corpus jobs compared with their DuckDB statement of the same result on sf0.01."""

from __future__ import annotations

import pytest

from sparktextprep.plans import corpus_jobs as C

from .compare import assert_same, sql_rows
from .conftest import data_dir, duck

CASES = [
    (C.blank_filter, C.BLANK_FILTER_SQL),
    (C.basic_tokens_job, C.BASIC_TOKENS_SQL),
    (C.build_vocabulary, C.BUILD_VOCABULARY_SQL),
    (C.encode_tokens, C.ENCODE_TOKENS_SQL),
    (C.truncate_ids, C.TRUNCATE_IDS_SQL),
    (C.pad_fixed, C.PAD_FIXED_SQL),
    (C.pad_dynamic, C.PAD_DYNAMIC_SQL),
    (C.mlm_line_rows, C.MLM_LINE_ROWS_SQL),
    (C.unknown_ratio_check, C.UNKNOWN_RATIO_CHECK_SQL),
    (C.length_profile, C.LENGTH_PROFILE_SQL),
    (C.hold_out_split, C.HOLD_OUT_SPLIT_SQL),
    (C.mlm_blocks, C.MLM_BLOCKS_SQL),
]


@pytest.fixture(scope="module")
def con():
    return duck("sf0.01")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_corpus_job_matches_sql(spark, con, job, sql):
    df = job(spark, data_dir("sf0.01"))
    assert_same(df, sql_rows(con, sql, df.columns))
