"""DuckDB SQL fragments shared by the reference SQL of several jobs."""

# Python's str.isspace() set written as an RE2 class (White_Space plus U+001C-U+001F).
DUCK_BLANK = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CURRENT_EXAMPLES_CTE = """
current AS (
  SELECT example_id, dataset, split, title, content, label, source_file, line_no, created_at, ingested_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY example_id
      ORDER BY ingested_at DESC, source_file DESC, line_no DESC, content DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM examples)
  ) WHERE rn = 1
)"""

NORM_LABEL = (
    "CASE WHEN regexp_matches(regexp_replace(label, '^{b}+|{b}+$', '', 'g'), '^[+-]?[0-9]+\\.0+$') "
    "THEN regexp_replace(regexp_replace(label, '^{b}+|{b}+$', '', 'g'), '\\.0+$', '') "
    "ELSE regexp_replace(label, '^{b}+|{b}+$', '', 'g') END"
).format(b=DUCK_BLANK)

# A current row (alias c, with its dataset definition d) passes validation:
# a known split name, some non-blank text column, a number as regression
# label and no fractional number as class label ('-1' and null pass).
NUMBER = "[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?"
_TRIMMED = "regexp_replace(c.label, '^{b}+|{b}+$', '', 'g')".format(b=DUCK_BLANK)
VALID_ROW = (
    "(regexp_full_match(c.split, '(train|dev|validation|validation_[0-9]+|test|test_[0-9]+)')"
    " AND NOT coalesce((list_contains(d.text_columns, 'title') IS NOT TRUE OR c.title IS NULL"
    " OR regexp_full_match(c.title, '{b}*'))"
    " AND (list_contains(d.text_columns, 'content') IS NOT TRUE OR c.content IS NULL"
    " OR regexp_full_match(c.content, '{b}*')), true)"
    " AND NOT coalesce({t} <> '-1' AND ("
    "(d.task = 'regression' AND NOT regexp_full_match({t}, '{n}'))"
    " OR (d.task IN ('binary', 'multiclass') AND regexp_full_match({t}, '{n}')"
    " AND TRY_CAST({t} AS DOUBLE) <> floor(TRY_CAST({t} AS DOUBLE)))), false))"
).format(b=DUCK_BLANK, t=_TRIMMED, n=NUMBER)

LABELLED_CTE = CURRENT_EXAMPLES_CTE + """,
normed AS (
  SELECT c.*, d.task, d.metric_name, """ + VALID_ROW + """ AS valid,
    CASE WHEN (""" + NORM_LABEL + """) = '-1' THEN NULL ELSE (""" + NORM_LABEL + """) END AS norm_label
  FROM current c JOIN datasets d USING (dataset)
  WHERE d.task IN ('binary', 'multiclass')
),
vocab AS (
  SELECT dataset, label, CAST(row_number() OVER (PARTITION BY dataset ORDER BY label) - 1 AS INTEGER) AS label_id
  FROM (SELECT DISTINCT dataset, norm_label AS label FROM normed
        WHERE norm_label IS NOT NULL AND (split = 'train' OR split LIKE '%validation%' OR split = 'test'))
),
sizes AS (SELECT dataset, count(*) AS n_classes FROM vocab GROUP BY dataset),
encoded AS (
  SELECT n.*, v.label_id AS vid, s.n_classes,
    CASE WHEN n.norm_label IS NULL THEN -1 WHEN v.label_id IS NOT NULL THEN v.label_id ELSE 0 END AS label_id,
    (n.norm_label IS NOT NULL AND v.label_id IS NULL) AS unknown_label
  FROM normed n LEFT JOIN vocab v ON n.dataset = v.dataset AND n.norm_label = v.label
  LEFT JOIN sizes s ON n.dataset = s.dataset
),
scored AS (
  SELECT s.score_id, s.run_name, s.logits, e.dataset, e.split, e.label_id, e.n_classes, e.task, e.metric_name, e.valid
  FROM (SELECT DISTINCT * FROM score_rows) s JOIN encoded e USING (example_id)
  WHERE e.label_id >= 0 AND NOT e.unknown_label AND NOT list_bool_or(list_transform(s.logits, lambda x: isnan(x)))
)"""
