"""Clean texts line by line, then judge what is left of each document.

Every line is checked on its own: is it a menu, made of signs, a standing
notice, or a scrap without an end mark? Failing lines are removed. A document
that loses too large a share of its words was no running text and is
rejected; one that loses little is kept without its debris. Documents that are
too short or repeat themselves are rejected before that.

Everything is built from Spark's own expressions on one row at a time, so
nothing is shuffled and a text of any length is judged in full.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WHITE_SIGNS = " \t\n\x0b\f\r"
WINDOW = 5

#: Signs that part the entries of a menu or a breadcrumb trail.
MENU_SIGNS = "|»›•·>"
#: A sentence end, perhaps followed by closing quotes or brackets.
ENDED = "[.!?…。！？:;][\\x22'”’»)\\]]*[\\x20\\x09-\\x0D]*$"
#: Notices that stand on many pages and say nothing about their text.
NOTICES = ["all rights reserved", "copyright ©", "copyright (c)", "licensed under", "released under",
           "is subject to the terms", "terms of use", "terms of service", "terms and conditions", "privacy policy",
           "cookie policy", "we use cookies", "accept cookies", "enable javascript", "javascript is disabled",
           "subscribe to our newsletter", "sign up for our newsletter", "click here to", "skip to content",
           "powered by wordpress", "lorem ipsum"]


@dataclass(frozen=True)
class Limits:
    """Where lines and documents fail. Shares are in hundredths."""

    least_words: int = 10
    most_repeated: int = 20
    most_lost: int = 50
    #: Words of a line without an end mark below which it is a scrap.
    scrap_words: int = 8
    #: Words above which a line with a notice in it is more than the notice.
    notice_words: int = 30
    #: Symbols for each hundred characters of words in a line.
    most_symbols: int = 10
    #: Words for each menu sign up to which a line is a menu.
    entry_words: int = 5


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _signs(text: Column, signs: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, signs, ""))).cast("long")


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """Words that lie in a window of ``width`` words found twice or more.

    Hashes tell texts without any repeat; only in the others are the windows
    themselves sorted and compared.
    """
    last = F.size(words) - width + 1

    def windows(key: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(1), last), lambda i: key(F.slice(words, i, F.lit(width))))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - p, F.lit(width))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def compared(found: Column) -> Column:
        again = F.filter(found, lambda w, i: w["words"].eqNullSafe(F.get(found, i - 1)["words"])
                         | w["words"].eqNullSafe(F.get(found, i + 1)["words"]))
        return _once(F.array_sort(F.transform(again, lambda w: w["at"])), covered)

    spelt = F.array_sort(F.transform(windows(lambda w: F.array_join(w, " ")),
                                     lambda w, i: F.struct(w.alias("words"), i.alias("at"))))
    unique = _once(windows(F.xxhash64), lambda h: F.size(F.array_distinct(h)) == F.size(h))
    return (F.when(last < 2, F.lit(0).cast("long")).when(unique, F.lit(0).cast("long"))
            .otherwise(_once(spelt, compared)))


def line_fault(line: Column, limits: Limits = Limits()) -> Column:
    """Why a line is removed: menu, symbols, notice or scrap; null for good lines."""
    # Conditions that fail for most lines and cost little come first.
    letters = F.length(F.translate(line, WHITE_SIGNS, ""))
    menu, symbols = _signs(line, MENU_SIGNS), _signs(line, SYMBOLS)
    notice = F.lower(line).rlike("|".join("\\Q" + n + "\\E" for n in NOTICES))

    def fault(words: Column) -> Column:
        return (F.when((menu >= 2) & (words <= (menu + 1) * (limits.entry_words + 1)), "menu")
                .when((symbols > 0) & (symbols * 100 > letters * limits.most_symbols), "symbols")
                .when((words <= limits.notice_words) & notice, "notice")
                .when((words < limits.scrap_words) & ~line.rlike(ENDED), "scrap"))
    return _once(F.regexp_count(line, F.lit(WORD)), fault)


def measured(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """All columns of ``docs`` in the struct ``row``, with measures and verdicts.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (see
    ``repeated_words``), clean_text, n_lost (words of removed lines),
    base_failed (too short, or too much repetition) and kept. A null or empty
    text has no words and fails. Lines without words are neither judged nor
    counted. Each row is judged alone: repeated rows give repeated results.
    """
    whole = F.coalesce(F.col("text"), F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        full = F.filter(lines, lambda line: line.rlike(WORD))
        good = F.filter(lines, lambda line: line_fault(line, limits).isNull() | ~line.rlike(WORD))
        return F.struct(_once(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                        F.array_join(good, "\n").alias("clean_text"))

    split = F.filter(F.split(whole, WHITE, -1), lambda w: w != "")
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        (F.length(whole) - _signs(whole, WHITE_SIGNS)).cast("long").alias("word_chars"),
        _signs(whole, SYMBOLS).alias("n_symbols"),
        _once(split, of_words).alias("w"), _once(F.split(whole, "\n", -1), of_lines).alias("l"))
    lost = F.col("n_words") - F.regexp_count("clean_text", F.lit(WORD))
    failed = ((F.col("n_words") < limits.least_words)
              | (F.col("n_repeat_words") * 100 > F.col("n_words") * limits.most_repeated))
    return (found.select("row", "w.*", "word_chars", "n_symbols", "l.*")
            .withColumn("n_lost", lost).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("n_lost") * 100 <= F.col("n_words") * limits.most_lost)))


def clean_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, without their failing lines; the columns of ``docs``."""
    good = measured(docs, limits).where("kept")
    return good.select(*[(F.col("clean_text") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
