"""Spelling variants: words of a corpus that differ by one character from a much more frequent one.

Words at edit distance 1 are found by asymmetric q-chunks.  The shorter word is cut into two disjoint chunks; one edit
spoils only one of them, so the other stands in the longer word as it is, moved by at most one place.  One chunk alone is
shared by too many words of a large vocabulary.  The spoiled half is therefore cut in two again, and the words are joined
on all that is left without one quarter.  The longer word contributes the grams at the places where these chunks can lie,
once for words of its own length and once for words with one character less.  Each pair that meets is verified on the
quarter that was left out.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_LENGTH, LEAST_COUNT = 7, 2
# A form is at least so many times as frequent as its variant.
FORM_FACTOR = 10
PARTS = 4
_START = f"CAST(size * ({{}}) div {PARTS} AS INT)"
LETTERS = r"[A-Za-zÀ-ÿ]+"


def word_counts(rows: DataFrame, text: str = "text") -> DataFrame:
    """How often (``n``) each ``word`` of at least seven letters occurs in all texts, if it does so twice or more.

    Words are runs of the letters A-Z and those from U+00C0 to U+00FF; only A-Z are put in lower case.
    """
    words = rows.select(F.explode(F.regexp_extract_all(rows[text], F.lit(LETTERS), F.lit(0))).alias("word"))
    words = words.where(F.length("word") >= LEAST_LENGTH)
    words = words.select(F.translate("word", string.ascii_uppercase, string.ascii_lowercase).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _chunks(words: DataFrame, more: int) -> DataFrame:
    """For each quarter of a word (``part``), the rest of it as a key, and the quarter itself (``cut``).

    With ``more`` 1, a word is cut like one with a character less, and each quarter in turn has one more.
    """
    words = words.selectExpr("*", f"length(word) - {more} AS size")
    parts = words.selectExpr("*", f"explode(sequence(0, {PARTS - 1})) AS part")
    places = parts.selectExpr("*", _START.format("part") + " AS start", _START.format("part + 1") + f" + {more} AS end")
    return places.selectExpr(
        "part", "size", "concat(left(word, start), substring(word, end + 1)) AS rest", "substring(word, start + 1, end - start) AS cut", "word", "n"
    )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (``word``, ``n``, ``near``, ``near_n``) that differ by one inserted, deleted or replaced character.

    Each pair is listed once in each direction.  ``words`` holds distinct words of four or more characters.
    """
    short = _chunks(words, 0)
    long = short.unionByName(_chunks(words, 1))
    long = long.withColumnsRenamed({"word": "near", "n": "near_n", "cut": "near_cut"})
    pairs = short.join(long, ["part", "size", "rest"]).where(F.levenshtein("cut", "near_cut", 1) == 1)
    # A character can be left out at several places, as in "ll".  Of the quarters with such a place the first counts.
    start = _START.format("part")
    once = f"""IF(length(near) = size, word < near, part = 0 OR substring(word, {start} + 1) != substring(near, {start} + 2))"""
    both = "inline(array(struct(word, n, near, near_n), struct(near AS word, near_n AS n, word AS near, n AS near_n)))"
    return pairs.where(once).selectExpr(both)


def group_variants(words: DataFrame) -> DataFrame:
    """The ``form`` and the ``root`` of each word, from distinct words and their counts ``n``.

    A word's form is its most frequent near word (of equally frequent ones the first by code points) if that is ten times
    as frequent; the root is reached by following forms to the last.  ``n_near`` counts the near words, and ``form_n`` is
    the form's count.  Words without a form have a null one and are their own root.  An empty table gives an empty one.
    """
    words = words.select("word", "n").checkpoint()
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("top")
    )
    is_form = -F.col("top.less") >= F.col("n") * FORM_FACTOR
    found = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("top.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("top.less")).alias("form_n"),
    ).checkpoint()
    # Each step looks twice as far.  Counts grow tenfold with each form, so the chains are short.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = joined.drop("next")
        if joined.where("next IS NOT NULL").isEmpty():
            break
    found = found.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(rows: DataFrame, text: str = "text") -> DataFrame:
    """The spelling variants among the words of all texts; see ``word_counts`` and ``group_variants``.

    Null and empty texts have no words.  Repeated rows count each time; other columns are ignored.
    """
    return group_variants(word_counts(rows, text))
