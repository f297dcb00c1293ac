"""Word jobs over line corpora (table ``text_lines``: corpus, file_name,
line_no, text) and the stop list (table ``stop_words``).

Each job comes in two layers: a DataFrame function that does the work on
any line DataFrame, and a job function ``name(spark, base_dir)`` that reads
the tables under ``base_dir`` and calls it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions import text as T
from logtally.operators import relational as R
from logtally.sources.readers import load_table

def word_order() -> list:
    """Count descending, then key ascending in byte order."""
    return [F.desc("cnt"), F.asc("word")]


# ---------------------------------------------------------------- DataFrame layer


def word_counts(
    lines: DataFrame,
    stop_words: Sequence[str],
    text_col: str = "text",
    whitespace: str = "unicode",
    by: Sequence[str] = (),
) -> DataFrame:
    """Occurrences of every clean word (optionally per ``by`` group)."""
    words = T.explode_clean_words(lines, text_col, stop_words, keep=by, whitespace=whitespace)
    return R.count_by(words, [*by, "word"])


def raw_token_frequencies(lines: DataFrame, text_col: str = "text", whitespace: str = "unicode") -> DataFrame:
    """Occurrences of every raw whitespace token, exactly as written."""
    tokens = lines.select(F.explode(T.raw_tokens(F.col(text_col), whitespace)).alias("token"))
    return R.count_by(tokens, ["token"])


def merge_token_counts(raw_counts: DataFrame, stop_words: Sequence[str], token_col: str = "token") -> DataFrame:
    """Clean each distinct raw token once and add up the counts that collide.

    Gives the same result as ``word_counts`` when the raw tokens were split on
    the same whitespace, but runs the cleaning regex over the vocabulary
    rather than over every occurrence.
    """
    words = T.explode_clean_words(raw_counts, token_col, stop_words, keep=["cnt"])
    return words.groupBy("word").agg(F.sum("cnt").alias("cnt"))


def _one_letter_left_out(word: Column) -> Column:
    """Hashes of a word and of the word without each of its letters; words one edit apart share one."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.xxhash64(F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(word)), shorter))


def _neighbours_swapped(word: Column, other: Column) -> Column:
    """True if swapping two neighbouring letters of ``word`` gives ``other``."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.length(word) - 1),
        lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.lit(1)), F.substring(word, i, F.lit(1)), F.substring(word, i + 2, F.length(word))) == other,
    )
    return (F.length(word) == F.length(other)) & swapped


def suggest_spellings(counts: DataFrame, min_length: int = 5, times: int = 50) -> DataFrame:
    """For words of ``counts`` (word, cnt) the most frequent word that one edit makes of them.

    An edit adds, deletes or replaces a letter or swaps two neighbours. Only
    words at least ``times`` as frequent are suggested. Words meet by what is
    left when one letter is left out, which few words share.
    """
    rare = counts.where(F.length("word") >= min_length)
    frequent = counts.where((F.col("cnt") >= times) & (F.length("word") >= min_length - 1))
    keyed = rare.select("word", "cnt", F.explode(_one_letter_left_out(F.col("word"))).alias("key"))
    known = frequent.select(F.col("word").alias("suggestion"), F.col("cnt").alias("suggestion_cnt"), F.explode(_one_letter_left_out(F.col("word"))).alias("key"))
    one_edit = (F.levenshtein("word", "suggestion") == 1) | _neighbours_swapped(F.col("word"), F.col("suggestion"))
    met = keyed.join(known, "key").where((F.col("suggestion_cnt") >= times * F.col("cnt")) & one_edit)
    best = met.groupBy("word", "cnt").agg(F.min(F.struct((-F.col("suggestion_cnt")).alias("order"), "suggestion")).alias("best"))
    return best.select("word", "cnt", "best.suggestion", (-F.col("best.order")).alias("suggestion_cnt"))


def ranked_words(counts: DataFrame, k: int, min_count: int = 1) -> DataFrame:
    """The first ``k`` words by count descending, then word, with their rank."""
    kept = counts.where(F.col("cnt") >= min_count) if min_count > 1 else counts
    top = R.top_k(kept, word_order(), k)
    return top.select(F.col("rank").cast("int"), "word", "cnt")


def bigram_counts(lines: DataFrame, stop_words: Sequence[str], text_col: str = "text") -> DataFrame:
    """Occurrences of each ordered pair of adjacent clean words within a line."""
    words = lines.select(T.clean_word_array(F.col(text_col), stop_words).alias("w"))
    rest = F.slice(F.col("w"), 2, F.greatest(F.size("w") - 1, F.lit(0)))
    pairs = F.transform(
        rest, lambda second, i: F.struct(F.element_at(F.col("w"), i + 1).alias("first"), second.alias("second"))
    )
    exploded = words.select(F.explode(pairs).alias("p")).select("p.first", "p.second")
    return R.count_by(exploded, ["first", "second"])


def document_frequency(lines: DataFrame, stop_words: Sequence[str], doc_col: str = "file_name") -> DataFrame:
    """Per word: number of distinct documents containing it and total count.

    Counted per (word, document) first, so the distinct count needs no
    second pass over the occurrences.
    """
    words = T.explode_clean_words(lines, "text", stop_words, keep=[doc_col])
    per_doc = R.count_by(words, ["word", doc_col])
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("cnt").alias("cnt"))


def tfidf_top_terms(per_group: DataFrame, k: int, group: str = "corpus") -> DataFrame:
    """Top ``k`` words per group by tf * ln(N / df); words in every group drop out.

    ``per_group`` holds (group, word, cnt).  Totals per group are a small
    aggregate joined back; the document frequency is a window per word, which
    spreads over the vocabulary rather than over the few groups.
    """
    totals = per_group.groupBy(group).agg(F.sum("cnt").alias("_total"))
    # one row per group, so counting them in one task is cheap
    totals = totals.withColumn("_groups", F.count(F.lit(1)).over(Window.partitionBy()))
    scored = (
        per_group.join(totals, group)
        .withColumn("_df", F.count(F.lit(1)).over(Window.partitionBy("word")))
        .withColumn(
            "score",
            (F.col("cnt") / F.col("_total")) * F.log(F.col("_groups").cast("double") / F.col("_df")),
        )
        .where(F.col("_df") < F.col("_groups"))
        .where(F.col("score") > 0)
    )
    top = R.top_k_per_group(scored, [group], [F.desc("score"), F.asc("word")], k)
    return top.select(group, F.col("rank").cast("int"), "word", "score")


def stop_word_share(lines: DataFrame, stop_words: Sequence[str], group: str = "corpus") -> DataFrame:
    """Raw tokens per group and how many of them a stop-word pass removes."""
    tokens = lines.select(group, F.explode(T.raw_tokens(F.col("text"))).alias("token"))
    agg = tokens.groupBy(group).agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count_if(T.is_stop_token(F.col("token"), stop_words)).alias("stop_tokens"),
    )
    return agg.withColumn("share", R.safe_divide("stop_tokens", "tokens"))


def file_profile(lines: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Per file: lines, blank lines, clean words and longest line in code points."""
    blank = F.col("text").rlike(f"^[{T.UNICODE_WHITESPACE}]*$")
    per_line = lines.select(
        "file_name",
        "corpus",
        blank.alias("_blank"),
        F.size(T.clean_word_array(F.col("text"), stop_words)).alias("_words"),
        F.length("text").alias("_chars"),
    )
    return per_line.groupBy("file_name").agg(
        F.max("corpus").alias("corpus"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_blank").alias("blank_lines"),
        F.sum("_words").cast("bigint").alias("words"),
        F.max("_chars").cast("int").alias("max_chars"),
    )


def distinct_words_estimate(lines: DataFrame, stop_words: Sequence[str], group: str = "corpus", lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct clean words per group.

    Each task builds one sketch per group and only sketches cross the
    network.  Sketches keep exact lists while a group is small and grow to
    ``2**lg_k`` registers (relative error about ``1.04 / 2**(lg_k/2)``, 0.8%
    at the default).
    """
    from logtally.operators.sketches import distinct_estimate

    words = T.explode_clean_words(lines, "text", stop_words, keep=[group])
    return distinct_estimate(words, [group], "word", "approx_words", lg_k)


def vocabulary_growth(lines: DataFrame, stop_words: Sequence[str], steps: int = 10, group: str = "corpus") -> DataFrame:
    """Distinct clean words seen after each ``1/steps`` of a group's lines.

    Lines are read in (file_name, line_no) order.  Step ``s`` covers the
    first ``floor(n * s / steps)`` of the group's ``n`` lines, and
    ``distinct_words`` counts the words whose first occurrence lies there.
    Line positions come from one distributed ranking of file names and line
    numbers, without the texts.  A word's first line is a min-aggregate that
    combines map-side, and only lines that bring new words look up their
    position; the running sum runs over ``steps`` rows per group.
    """
    line = ["file_name", "line_no"]
    ranked = R.rank_all(lines.select(group, *line), [F.col(group).asc_nulls_first(), *map(F.asc, line)], "_pos")
    # each group's lines are one run of global positions starting at _start
    sizes = ranked.groupBy(group).agg(F.count(F.lit(1)).alias("_lines"), F.min("_pos").alias("_start"))
    words = T.explode_clean_words(lines, "text", stop_words, keep=[group, *line])
    first = words.groupBy(group, "word").agg(F.min(F.struct(*line)).alias("_line"))
    found = first.groupBy(F.col(group).alias("_g"), "_line").agg(F.count(F.lit(1)).alias("_found"))
    # a line stored more than once stands at its first position
    places = ranked.groupBy(group, F.struct(*line).alias("_at_line")).agg(F.min("_pos").alias("_first"))
    same = F.col(group).eqNullSafe(F.col("_g")) & F.col("_line").eqNullSafe(F.col("_at_line"))
    # integer arithmetic: the step whose share of lines first reaches the position
    new_words = (
        places.join(found, same)
        .select(group, "_first", "_found")
        .join(sizes, group)
        .withColumn("_at", F.col("_first") - F.col("_start") + F.lit(1))
        .groupBy(group, F.expr(f"({steps} * _at + _lines - 1) div _lines").cast("int").alias("step"))
        .agg(F.sum("_found").alias("_new"))
    )
    grid = sizes.select(group, "_lines", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    per_step = grid.join(new_words, [group, "step"], "left")
    running = Window.partitionBy(group).orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_step.select(
        group,
        F.col("step").cast("int"),
        F.expr(f"(_lines * step) div {steps}").cast("bigint").alias("lines"),
        F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(running).cast("bigint").alias("distinct_words"),
    )


# ---------------------------------------------------------------- job layer


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    lines = load_table(spark, base_dir, "text_lines")
    stop = T.stop_words_from(load_table(spark, base_dir, "stop_words"))
    return lines, stop


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean word of the line corpora with its count, ASCII-whitespace split."""
    lines, stop = _inputs(spark, base_dir)
    return word_counts(lines, stop, whitespace="ascii")


def frequent_words(spark: SparkSession, base_dir: str, min_count: int = 11, k: int = 2000) -> DataFrame:
    """The ``k`` most frequent clean words seen at least ``min_count`` times."""
    lines, stop = _inputs(spark, base_dir)
    return ranked_words(word_counts(lines, stop, whitespace="ascii"), k, min_count)


def top_words(spark: SparkSession, base_dir: str, k: int = 2000) -> DataFrame:
    """The ``k`` most frequent clean words, Unicode-whitespace split."""
    lines, stop = _inputs(spark, base_dir)
    return ranked_words(word_counts(lines, stop), k)


def word_count_from_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unicode-split clean word counts via raw token counts cleaned once per token."""
    lines, stop = _inputs(spark, base_dir)
    return merge_token_counts(raw_token_frequencies(lines), stop)


def word_count_by_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean word counts per corpus."""
    lines, stop = _inputs(spark, base_dir)
    return word_counts(lines, stop, by=["corpus"])


def raw_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of raw whitespace tokens before any cleaning."""
    lines = load_table(spark, base_dir, "text_lines")
    return raw_token_frequencies(lines)


def word_bigram_counts(spark: SparkSession, base_dir: str, k: int = 1000) -> DataFrame:
    """The ``k`` most frequent adjacent clean-word pairs within a line."""
    lines, stop = _inputs(spark, base_dir)
    top = R.top_k(bigram_counts(lines, stop), [F.desc("cnt"), F.asc("first"), F.asc("second")], k)
    return top.select(F.col("rank").cast("int"), "first", "second", "cnt")


def word_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clean word: number of source files holding it and total count."""
    lines, stop = _inputs(spark, base_dir)
    return document_frequency(lines, stop)


def corpus_top_terms_tfidf(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most distinctive clean words of each corpus by tf-idf."""
    lines, stop = _inputs(spark, base_dir)
    return tfidf_top_terms(word_counts(lines, stop, by=["corpus"]), k)


def stop_word_share_by_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per corpus: raw tokens, stop tokens and their share."""
    lines, stop = _inputs(spark, base_dir)
    return stop_word_share(lines, stop)


def line_stats_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source file: lines, blank lines, clean words and longest line."""
    lines, stop = _inputs(spark, base_dir)
    return file_profile(lines, stop)


def approx_distinct_words_by_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct clean words per corpus (HyperLogLog++, 1% rsd)."""
    lines, stop = _inputs(spark, base_dir)
    return distinct_words_estimate(lines, stop)


def approx_top_words(spark: SparkSession, base_dir: str, k: int = 2000) -> DataFrame:
    """The ``k`` most frequent clean words with an estimated count."""
    lines, stop = _inputs(spark, base_dir)
    top = R.top_k(word_counts(lines, stop), word_order(), k)
    return top.select("word", F.col("cnt").cast("double").alias("est_cnt"))


def corpus_vocabulary_growth(spark: SparkSession, base_dir: str, steps: int = 10) -> DataFrame:
    """Distinct clean words per corpus after each tenth of its lines."""
    lines, stop = _inputs(spark, base_dir)
    return vocabulary_growth(lines, stop, steps)


def spelling_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rare words of the line corpora with the frequent word that they probably misspell."""
    lines, stop_words = _inputs(spark, base_dir)
    return suggest_spellings(word_counts(lines, stop_words))
