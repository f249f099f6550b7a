"""Cleaning steps on hand-written posts and on the real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from polarity.functions import text as T
from polarity.plans import queries

# Invented posts with the cases the cleaner must handle, and what it must give.
CLEAN_CASES = [
    ("RT @Budi: Mantap!!! http://t.co/x #Pemilu2019 :)", "USER_MENTION mantap LINK pemilu2019"),
    ("RT @ana_7: Bagus!!! https://lnk.example/x #Promo2026 :)", "USER_MENTION bagus LINK promo2026"),
    ("so good :D xD <3", "so good d xd"),
    ("bad... really bad :(", "bad really bad"),
    ("mail a@b.com now", "mail aUSER_MENTION now"),
    ("awww.so cute", "aLINK cute"),
    ("@www.x.com hi", "USER_MENTION hi"),
    ("it's 5pm, $20 u.s. e-mail", "its u.s. email"),
    ("café über naïve", "caf ber nave"),
    ("#a#b #2019", "ab"),
    ("start rt art rt.", "start art"),
    ("ért rté", "rt rt"),
    ("wait..what", "wait what"),
    ("!!! 123", ""),
    (":D", "d"),
    ("", ""),
    ("   \t\n ", ""),
    ("Tab\there\nnew   line", "tab here new line"),
    ("HTTPS://X.COM stays", "LINK stays"),
    ("x" * 3 + " " + "y" * 30000, "xxx " + "y" * 30000),
    (None, None),
]

EMOTICON_CASES = [
    ("so good :D xD <3", "so good EMO_POS EMO_POS EMO_POS"),
    ("bad... really bad :(", "bad really bad EMO_NEG"),
    ("boxd note: done ;) :'(", "boxd note done EMO_POS EMO_NEG"),
    ("love (: and ;-d and x-d", "love EMO_POS and EMO_POS and EMO_POS"),
    ("sad ): cry :\"( and :,(", "sad EMO_NEG cry EMO_NEG and EMO_NEG"),
    ("hug :* kiss", "hug EMO_POS kiss"),
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("t"))).collect()]


def test_clean_text_golden(spark):
    inputs = [c[0] for c in CLEAN_CASES]
    assert _apply(spark, T.clean_text, inputs) == [c[1] for c in CLEAN_CASES]


def test_clean_text_by_tokens_golden(spark):
    inputs = [c[0] for c in CLEAN_CASES]
    assert _apply(spark, T.clean_text_by_tokens, inputs) == [c[1] for c in CLEAN_CASES]


def test_clean_text_emoticons_golden(spark):
    got = _apply(spark, lambda c: T.clean_text(c, emoticons=True), [c[0] for c in EMOTICON_CASES])
    assert got == [c[1] for c in EMOTICON_CASES]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fast_cleaner_equals_step_by_step(spark, scale):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    raw = spark.read.parquet(f"{base}/tweets_raw.parquet")
    for emo in (False, True):
        mismatches = raw.where(
            ~T.clean_text(F.col("tweets"), emo).eqNullSafe(T.clean_text_by_tokens(F.col("tweets"), emo))
        ).count()
        assert mismatches == 0


def test_cleaned_text_laws(spark, medium):
    cleaned = queries.clean_text(spark, medium).where(F.col("tweets").isNotNull())
    bad = cleaned.where(
        F.col("tweets").rlike(r"[^\x00-\x7F]") | F.col("tweets").contains("  ")
        | F.col("tweets").startswith(" ") | F.col("tweets").endswith(" ")
    ).count()
    assert bad == 0


def test_single_steps(spark):
    cases = [
        (T.drop_retweet_marker, "start rt art rt.", "start  art ."),
        (T.drop_retweet_marker, "RT stays", "RT stays"),
        (T.drop_retweet_marker, "ért", "ért"),
        (T.drop_retweet_marker, "rt rt rt", "  "),
        (T.collapse_dots, "wait..what… a.b", "wait what… a.b"),
        (T.mask_mentions, "a@b.com now @ x", "aUSER_MENTION now @ x"),
        (T.mask_links, "awww.so HTTPS://x http://y", "aLINK HTTPS://x LINK"),
        (T.unwrap_hashtags, "#Sun #a#b # x", "'Sun' 'a#b' # x"),
        (T.squeeze_whitespace, "\x01 a \t\n b \x0b", "a b"),
        (T.squeeze_whitespace, "a  b", "a  b"),
        (T.strip_punctuation, "café e-mail $5.0 😀", "caf email $5.0 "),
        (T.lowercase, "ÄБВ Straße", "äбв straße"),
        (T.tag_positive_emoticons, ":) : )", " EMO_POS   EMO_POS "),
        (T.tag_positive_emoticons, "boxd xd", "boxd  EMO_POS "),
        (T.tag_negative_emoticons, ":( ) :", " EMO_NEG   EMO_NEG "),
    ]
    for fn, given, want in cases:
        assert _apply(spark, fn, [given]) == [want], (fn.__name__, given)


def test_tokenize_and_trigrams(spark):
    tokens = _apply(spark, T.tokenize, ["", "  ", " a", "a  b", "a b  ", "a\tb", None])
    assert tokens == [[""], [], ["", "a"], ["a", "", "b"], ["a", "b"], ["a\tb"], None]
    grams = _apply(spark, T.char_ngrams, ["", "ab", "abc", "abcd", "a b"])
    assert grams == [[], ["ab"], ["abc"], ["abc", "bcd"], ["a b"]]


def test_keep_and_join_words(spark):
    words = _apply(spark, lambda c: T.keep_words(T.tokenize(c)),
                   ["u.s. USER_MENTION 5pm $20  café ok_1 abc\n"])
    assert words == [["u.s.", "USER_MENTION", "ok_1"]]
    joined = _apply(spark, lambda c: T.join_words(T.keep_words(T.tokenize(c))), ["5pm", None, " a  b "])
    assert joined == ["", None, "a b"]


def test_no_python_in_cleaning_plan(spark, medium):
    df = queries.clean_text(spark, medium)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_char_ngrams_other_widths(spark):
    assert _apply(spark, lambda c: T.char_ngrams(c, 1), ["", "ab"]) == [[], ["a", "b"]]
    assert _apply(spark, lambda c: T.char_ngrams(c, 4), ["abc", "abcde"]) == [["abc"], ["abcd", "bcde"]]


def test_punctuation_is_everything_outside_the_kept_classes(spark):
    chars = spark.range(1, 0x3000).select(F.char("id").alias("c")).unionByName(
        spark.createDataFrame([("é",), ("\u2028",), ("\U0001f600",), ("a\x0b\x0c.$_-b",)], "c string"))
    assert chars.where(T.strip_punctuation("c") != F.regexp_replace("c", r"[^\w\s.$]", "")).count() == 0


def test_edges_are_trimmed_without_a_pattern(spark):
    rows = spark.createDataFrame([("\x00 \x1f a \x01 b\t\n\x00",), (" \n",), ("\xa0a\xa0",), (None,)], ["tweets"])
    squeezed = rows.select(T.squeeze_whitespace("tweets").alias("t"))
    assert [r.t for r in squeezed.collect()] == ["a \x01 b", "", "\xa0a\xa0", None]
    assert squeezed._jdf.queryExecution().analyzed().toString().count("regexp_replace") == 1
