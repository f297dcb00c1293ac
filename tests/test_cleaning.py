"""The word-cleaning rule on hand-written lines, including odd characters."""

import pytest
from pyspark.sql import functions as F

from logtally.functions import text as T

CASES = [
    ("The cat, the CAT!", ["cat", "cat"], ["cat", "cat"]),
    ("We'll do well", ["well"], ["well"]),
    ("don't dont don’t", ["dont", "dont"], ["dont", "dont"]),
    ("'the' 'don't'", ["dont"], ["dont"]),
    ("dog's dogs'", ["dogs", "dogs"], ["dogs", "dogs"]),
    ("well-known e.g. R2D2 1984", ["wellknown", "eg", "rd"], ["wellknown", "eg", "rd"]),
    ("café Kelvin", ["caf", "elvin"], ["caf", "elvin"]),
    ("@bob #Fun http://t.co/x1 &amp;", ["bob", "fun", "httptcox", "amp"], ["bob", "fun", "httptcox", "amp"]),
    ("red fox", ["red", "fox"], ["redfox"]),
    ("red\u000bfox", ["red", "fox"], ["redfox"]),
    ("red　fox den", ["red", "fox", "den"], ["redfoxden"]),
    ("tab\tand\nline\rfeed\fform", ["tab", "line", "feed", "form"], ["tab", "line", "feed", "form"]),
    ("''' 123 ...", [], []),
    ("", [], []),
    (None, [], []),
]


@pytest.fixture(scope="module")
def stop(spark, data_root):
    return T.stop_words_from(spark.read.parquet(f"{data_root}/sf0.001/stop_words.parquet"))


def test_stop_list_is_read_whole(stop):
    assert len(stop) == 174


def test_clean_word_array(spark, stop):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, text string")
    rows = df.select(
        "i",
        T.clean_word_array(F.col("text"), stop).alias("u"),
        T.clean_word_array(F.col("text"), stop, "ascii").alias("a"),
    ).collect()
    for r in rows:
        _, unicode_words, ascii_words = CASES[r.i]
        assert r.u == unicode_words, CASES[r.i]
        assert r.a == ascii_words, CASES[r.i]


def test_explode_matches_array_form(spark, stop):
    df = spark.createDataFrame([(c[0],) for c in CASES], "text string")
    exploded = sorted(r.word for r in T.explode_clean_words(df, "text", stop).collect())
    arrays = sorted(w for r in df.select(T.clean_word_array(F.col("text"), stop).alias("w")).collect() for w in r.w)
    assert exploded == arrays


def test_clean_text_joins_with_spaces(spark, stop):
    df = spark.createDataFrame([("The cat\nsat!",), ("the",), (None,)], "text string")
    got = [r[0] for r in df.select(T.clean_text(F.col("text"), stop)).collect()]
    assert got == ["cat sat", "", ""]


def test_stop_tokens(spark, stop):
    df = spark.createDataFrame([("The",), ("'the'",), ("we'll",), ("well",), ("don’t",)], "t string")
    got = [r[0] for r in df.select(T.is_stop_token(F.col("t"), stop)).collect()]
    assert got == [True, True, True, False, False]


def test_a_stop_list_of_any_length_is_applied(spark, stop, monkeypatch):
    monkeypatch.setattr(T, "EMBEDDED_STOP_WORDS", 100)
    table = spark.createDataFrame([(w,) for w in [*stop, *stop, None]], "word string")
    long = T.stop_words_from(table)
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, text string")
    for whitespace, column in (("unicode", 1), ("ascii", 2)):
        found = T.explode_clean_words(df, "text", long, ["i"], whitespace).collect()
        assert sorted(map(tuple, found)) == sorted((i, w) for i, c in enumerate(CASES) for w in c[column])
    with pytest.raises(ValueError, match="up to 100 words"):
        T.clean_text(F.col("text"), long)


def test_letters_and_whitespace_are_kept_of_all_characters(spark):
    codes = spark.range(1, 0x20000).where("id NOT BETWEEN 55296 AND 57343")
    wide = {*range(9, 14), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
    letters = {39, *range(65, 91), *range(97, 123)}
    character = F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32")
    for whitespace, spaces in {"unicode": wide, "ascii": {9, 10, 12, 13, 32}}.items():
        kept = codes.where(T.letters_only(character, whitespace) != "")
        assert {r.id for r in kept.collect()} == letters | spaces
