"""Line-first cleaning: judge every line, drop the failing ones, then judge what is left.

A line fails when it is

* unfinished: at most ``short_words`` words and no closing punctuation, as menu
  entries, buttons and headings are;
* navigation: a row of links, told by separators (``|``, ``>``, ``»``, ``·``) that
  make up a third of its words or more;
* boilerplate: a standard notice (cookies, rights, licences, scripts, sign-up).

A text is rejected when the lines that fail hold more than ``max_lost`` of its words,
or when the text as a whole is too short or repeats itself too much.

Texts without words (NULL, empty, white space) have zero counts and are rejected.
Every row is judged by itself, so repeated rows get equal results, and nothing is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.llm.words import SPACES, carry_row, let, text_or_empty, word_count, words

SYMBOLS = "#*$%&|<>"

NOTICES = (
    "all rights reserved",
    "privacy policy",
    "terms of (use|service)",
    "(uses?|accept|enable) cookies",
    "(enable|requires) javascript",
    "(licensed|released) under",
    "(sign|log) (in|up) (to|for)",
    "subscribe to",
    "share (this|on)",
    "click here",
)

FINISHED = r"[.!?…。:;\"'”’»)\]][\x20\x09-\x0D]*$"
LINK_MARK = r"(^|[\x20\x09-\x0D])[|>»·•/]+(?=$|[\x20\x09-\x0D])"


def failing_rule(line: Column, short_words: int = 3) -> Column:
    """The first rule that ``line`` fails, or NULL."""
    n = F.size(F.split(line, SPACES))
    notice = F.lit("(?i)(" + "|".join(NOTICES) + ")")
    return (
        F.when((F.size(F.split(line, LINK_MARK)) - 1) * 3 >= n, "navigation")
        .when((n <= short_words) & ~line.rlike(FINISHED), "unfinished")
        .when((n <= 30) & F.regexp_like(line, notice), "boilerplate")
    )


def repeated_words(w: Column) -> Column:
    """How many of the words ``w`` lie in a three-word window that occurs again.

    Windows are compared by 64-bit hash.  Only texts that repeat a window at all sort their
    windows to find where.
    """

    def covered(starts: Column) -> Column:
        # Each window covers three words, or as many as there are before the next one.
        spans = F.transform(starts, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - x, F.lit(3))))
        return F.aggregate(spans, F.lit(0), lambda a, x: a + x)

    def again(s: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            return F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), let(let(placed, again), covered)).otherwise(0)

    windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    return F.when(F.size(w) >= 3, let(windows, count)).otherwise(0)


def judge_lines(docs: DataFrame, text: str = "text", short_words: int = 3, max_lost: float = 0.5) -> DataFrame:
    """Clean and judge every row of ``docs``.

    Returns ``row`` (all input columns as a struct), the counts of the whole text
    (``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``),
    ``base_failed``, ``clean_text`` (the lines that pass), ``n_lost_words`` and ``kept``.
    """
    t = text_or_empty(F.col(f"row.`{text}`"))
    full = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    good = F.filter(F.split(t, "\n"), lambda x: failing_rule(F.trim(x), short_words).isNull())
    df = carry_row(docs).select(
        "row",
        let(words(t), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).cast("long").alias("again"))).alias("w"),
        F.length(F.regexp_replace(t, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array_join(good, "\n").alias("clean_text"),
    )
    df = df.select(
        "row", F.col("w.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("w.again").alias("n_repeat_words"),
        "clean_text", (F.col("w.n") - word_count(F.col("clean_text"))).alias("n_lost_words"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return df.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_lost_words") <= max_lost * F.col("n_words"))
    )
