"""Text rules as JVM-side column expressions.

Blank test, label trimming, basic (BERT-style) tokens and personal-data
masking are plain ``pyspark.sql.functions`` expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as blank: the Unicode White_Space
# property plus the information separators U+001C-U+001F (Java regex syntax).
BLANK_CLASS = r"\p{IsWhite_Space}\x{1C}-\x{1F}"

# CJK unified ideographs (main block, extension A, compatibility block and the
# supplementary-plane extensions); each is a token of its own.
CJK_CLASS = r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{2FA1F}"

# ASCII symbols that are split off like punctuation although Unicode puts them
# in the symbol categories.
PUNCT_SYMBOLS = r"$+<=>^`|~"

# One token: a CJK ideograph, a punctuation character, or a run of anything
# else that is not blank (matched possessively: a run never gives back).
TOKEN_PATTERN = (
    "[" + CJK_CLASS + "]"
    + "|[\\p{P}" + PUNCT_SYMBOLS + "]"
    + "|[^" + BLANK_CLASS + "\\p{P}" + PUNCT_SYMBOLS + CJK_CLASS + "]++"
)

BLANK_PATTERN = "^[" + BLANK_CLASS + "]*$"
EDGE_BLANKS_PATTERN = "^[" + BLANK_CLASS + "]+|[" + BLANK_CLASS + "]+$"


@functools.lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """(from, to) strings for ``translate`` that remove accents.

    Built by rule from the Unicode database: every character whose canonical
    decomposition, without combining marks (category Mn), is one other
    character maps to that character; every combining mark is deleted.
    Those that give several characters are in :func:`wide_decompositions`.
    """
    mapped_from, mapped_to, deleted = [], [], []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.category(ch) == "Mn":
            deleted.append(ch)
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if len(base) == 1 and base != ch:
            mapped_from.append(ch)
            mapped_to.append(base)
    return "".join(mapped_from) + "".join(deleted), "".join(mapped_to)


def is_blank(col: Column) -> Column:
    """True when the text is null, empty or only blank characters."""
    return col.isNull() | col.rlike(BLANK_PATTERN)


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing blank characters (as Python's strip())."""
    return F.regexp_replace(col, EDGE_BLANKS_PATTERN, "")


# Hangul syllables lie in order of their leading consonant, vowel and final
# consonant; the first final stands for none.
HANGUL_FIRST, HANGUL_LAST = "\uAC00", "\uD7A3"
HANGUL_LEADS, HANGUL_VOWELS, HANGUL_FINALS = (
    "".join(map(chr, range(first, first + n))) for first, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))


@functools.lru_cache(maxsize=1)
def wide_decompositions() -> dict[str, str]:
    """The few characters other than Hangul syllables that decompose into several, without combining marks."""
    found = {}
    for ch in map(chr, [*range(0x80, 0xAC00), *range(0xF900, 0x110000)]):
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn")
        if len(base) > 1:
            found[ch] = base
    return found


def decompose_wide(col: Column) -> Column:
    """``col`` with Hangul syllables and other characters that consist of several put as those; most texts have none."""
    wide = wide_decompositions()
    others = F.create_map(*[F.lit(x) for pair in wide.items() for x in pair])

    def parts(c: Column) -> Column:
        place = F.ascii(c) - ord(HANGUL_FIRST)
        final = place % 28
        syllable = F.concat(
            F.substring(F.lit(HANGUL_LEADS), F.floor(place / 588).cast("int") + 1, F.lit(1)),
            F.substring(F.lit(HANGUL_VOWELS), F.floor(place % 588 / 28).cast("int") + 1, F.lit(1)),
            F.when(final > 0, F.substring(F.lit(HANGUL_FINALS), final, F.lit(1))).otherwise(""))
        return F.when(c.between(HANGUL_FIRST, HANGUL_LAST), syllable).otherwise(F.coalesce(F.element_at(others, c), c))

    holds_wide = col.rlike(f"[{HANGUL_FIRST}-{HANGUL_LAST}{''.join(wide)}]")
    return F.when(holds_wide, F.array_join(F.transform(F.split(col, ""), parts), "")).otherwise(col)


def strip_accents(col: Column) -> Column:
    src, dst = accent_table()
    return F.translate(decompose_wide(col), src, dst)


def basic_tokens(col: Column) -> Column:
    """array<string> of basic tokens: lower-cased, accents removed, split.

    Null text gives null.
    """
    return F.regexp_extract_all(strip_accents(F.lower(col)), F.lit(TOKEN_PATTERN), 0)


# Personal-data patterns and their placeholders, applied in this order.
EMAIL_PATTERN = r"[A-Za-z0-9._%+\-]+@(?:[A-Za-z0-9\-]+\.)+[A-Za-z]{2,}"
IPV4_PATTERN = (
    r"(?<![0-9])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}"
    r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?![0-9])"
)
PHONE_PATTERN = r"(?<![0-9])\+?[0-9](?:[ .\-]?[0-9]){8,14}(?![0-9])"
PERSONAL_DATA = (
    (EMAIL_PATTERN, "|||EMAIL_ADDRESS|||"),
    (IPV4_PATTERN, "|||IP_ADDRESS|||"),
    (PHONE_PATTERN, "|||PHONE_NUMBER|||"),
)


def mask_personal_data(col: Column) -> tuple[Column, Column]:
    """(masked text, number of replacements) for e-mail, IPv4 and phone strings."""
    text = col
    count = F.lit(0)
    for pattern, placeholder in PERSONAL_DATA:
        count = count + F.size(F.regexp_extract_all(text, F.lit(pattern), 0))
        text = F.regexp_replace(text, pattern, placeholder)
    return text, F.when(col.isNull(), F.lit(0)).otherwise(count).cast("int")


def mask_personal_columns(df: DataFrame, col: str, count_col: str) -> DataFrame:
    """``col`` with e-mail, IPv4 and phone strings replaced, and ``count_col`` replacements.

    The same rules as :func:`mask_personal_data`, one column per step, so
    each pattern runs once on the text the previous step left.
    """
    out = df.withColumn(count_col, F.lit(0))
    for pattern, placeholder in PERSONAL_DATA:
        out = out.withColumn(count_col, F.col(count_col) + F.coalesce(F.size(F.regexp_extract_all(F.col(col), F.lit(pattern), 0)), F.lit(0)))
        out = out.withColumn(col, F.regexp_replace(F.col(col), pattern, placeholder))
    return out.withColumn(count_col, F.when(F.col(col).isNull(), F.lit(0)).otherwise(F.col(count_col)).cast("int"))
