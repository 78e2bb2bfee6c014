"""Line-first cleaning of web text, with repetition and symbol counts.

Each line is judged on its own; lines that fail are removed, and a document
that loses too much of its text is rejected.  All rules are column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: A line of running text ends with one of these, closing quotes or brackets aside.
ENDS = r"""[.!?…:;。！？]["'”’»)\]]*\s*\z"""
#: Phrases of page furniture rather than text.
BOILERPLATE = ("all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
               "enable javascript", "lorem ipsum", "sign in to", "subscribe to our", "click here")
#: Separators between the entries of a menu.
MENU = r"[|»›•·>]"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often and
    however deep inside other functions it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a run of ``width`` words that the list has twice or more."""
    def count(runs: Column) -> Column:
        n = F.size(runs)
        same = lambda i, j: F.get(runs, i)["run"] == F.get(runs, j)["run"]
        twice = F.filter(F.sequence(F.lit(0), n - 1), lambda i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
        covered = F.flatten(F.transform(twice, lambda i: F.array(*[F.get(runs, i)["at"] + k for k in range(width)])))
        return F.size(F.array_distinct(covered))

    n = F.size(words)
    runs = F.transform(F.sequence(F.lit(0), n - width),
                       lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(width)]).alias("run"), i.alias("at")))
    return F.when(n > width, bind(F.sort_array(runs), count)).otherwise(0)


def line_passes(line: Column, least_words: int = 3) -> Column:
    """Whether a line is text: it ends like a sentence, is not mostly menu
    separators or symbols, is not to a fifth or more boilerplate phrases and is
    not all capitals.
    An empty line passes; it only separates."""
    n = F.size(F.split(F.trim(line), SPACE))
    low = F.lower(line)
    furniture = F.lit(0)
    for phrase in BOILERPLATE:
        furniture += F.when(low.contains(phrase), F.regexp_count(low, F.lit(phrase)) * len(phrase.split())).otherwise(0)
    prose = (line.rlike(ENDS) | (n >= 4 * least_words)) & (F.regexp_count(line, F.lit(MENU)) * 5 <= n) \
        & (F.regexp_count(line, F.lit(r"[#*$%&<>{}]")) * 5 <= n) & ((furniture == 0) | (furniture * 5 < n)) & ((line != F.upper(line)) | (n < least_words))
    return prose | (F.trim(line) == "")


def clean(df: DataFrame, text: str = "text", least_words: int = 50, most_repeated: float = 0.5, most_lost: float = 0.5) -> DataFrame:
    """``df`` with counts, ``cleaned_text`` and the verdict ``kept``.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``cleaned_text`` (the lines that
    pass), ``lost`` (share of characters removed), ``base_failed`` (fewer than
    ``least_words`` words, or more than ``most_repeated`` of them in repeated
    runs) and ``kept``.  A null text has no words and fails.  Columns of
    ``df`` with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def measure(t: Column) -> Column:
        by_word = lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), repeated_words(w).alias("n_repeat_words"))
        full = lambda lines: F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        by_line = lambda lines: F.struct((F.size(full(lines)) - F.size(F.array_distinct(full(lines)))).alias("n_dup_lines"),
                                         F.array_join(F.filter(lines, line_passes), "\n").alias("cleaned_text"))
        return F.struct(bind(words(t), by_word).alias("w"), bind(F.split(t, "\n"), by_line).alias("l"), F.regexp_count(t, F.lit(r"[#*$%&|<>]")).alias("n_symbols"), F.length(t).alias("n"))

    df = df.withColumn("_m", bind(whole, measure))
    m = F.col("_m")
    df = df.withColumns({c: m["w"][c].cast("long") for c in ("n_words", "word_chars", "n_repeat_words")}
                        | {"n_dup_lines": m["l"]["n_dup_lines"].cast("long"), "n_symbols": m["n_symbols"].cast("long"), "cleaned_text": m["l"]["cleaned_text"],
                           "lost": F.when(m["n"] > 0, 1 - F.length(m["l"]["cleaned_text"]) / m["n"]).otherwise(0.0)}).drop("_m")
    df = df.withColumn("base_failed", (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    return df.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= most_lost))
