"""Line-first cleaning of documents, in DataFrame functions only.

Each line is judged on its own first: lines dense with marks, navigation bars
and boilerplate phrases are taken out.  A document is then rejected when too
much of its text went with those lines, or when its whole text is too short or
repeats itself.  Every rule works inside the document's row, so the job is one
scan without a shuffle and hot sources cost nothing extra.

NULL and blank texts have no words and are rejected.  Rows are judged one by
one, so repeated rows get equal verdicts.  Input columns named like an output
column are replaced; all others pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import SPACE, matches, words

SYMBOLS = r"[#*$%&|<>]"
MARKS = r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]"
SEPARATORS = "[|»›·•>]"
BOILERPLATE = (
    r"(?i)terms of (use|service)|privacy policy|(accept|enable|uses) cookies|enable javascript"
    r"|subscribe to our|sign up for our|click here to"
)

BOILERPLATE_PERCENT = 10

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LOST_SHARE = 0.5

_PRIVATE = ["__words", "__hashes", "__windows", "__sorted", "__starts", "__lines", "__good"]


def failed_line_rule(line: Column) -> Column:
    """Name of the first rule that ``line`` breaks, NULL for a good line.

    ``punctuation``: more than a fifth of the line is marks, two marks being
    allowed to any line.  ``navigation``: three separators or more, one for
    every four words at least.  ``boilerplate``: cookie, policy or sign-up phrases
    that make up a tenth of the words, so an article that mentions one stays.
    Licence notices stay, as they say how a text may be used.
    """
    separators = matches(line, SEPARATORS)
    phrases = F.array_join(F.regexp_extract_all(line, F.lit(BOILERPLATE), F.lit(0)), " ")
    return (
        F.when(matches(line, MARKS) > 0.2 * F.length(line) + 2, "punctuation")
        .when((separators >= 3) & (4 * separators >= F.size(words(line))), "navigation")
        .when(line.rlike(BOILERPLATE) & (100 * F.size(words(phrases)) >= BOILERPLATE_PERCENT * F.size(words(line))), "boilerplate")
    )


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text.

    A repeated word lies in a five-word window that the text holds twice or
    more.  Windows are compared as 64-bit hashes: sorting them with their
    positions puts equal ones side by side, and the gaps between the repeated
    positions give the number of words that they cover.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    near = lambda i, by: F.get(F.col("__sorted"), i + by)["h"]
    return (
        docs.withColumn("__words", words(F.col(text)))
        .withColumns(
            {
                "n_words": F.size("__words").cast("long"),
                "word_chars": F.length(F.array_join("__words", "")).cast("long"),
                "n_symbols": matches(whole, SYMBOLS).cast("long"),
                "__lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")),
                "__hashes": F.transform("__words", lambda w: F.xxhash64(w)),
            }
        )
        .withColumns(
            {
                "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
                "__windows": F.transform(
                    F.slice("__hashes", 1, F.greatest(F.size("__hashes") - (WINDOW - 1), F.lit(0))),
                    lambda h, i: F.xxhash64(h, *(F.get(F.col("__hashes"), i + k) for k in range(1, WINDOW))),
                ),
            }
        )
        .withColumn(
            "__sorted",
            F.when(
                F.size(F.array_distinct("__windows")) < F.size("__windows"),
                F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            ),
        )
        .withColumn(
            "__starts",
            F.sort_array(
                F.transform(
                    F.filter("__sorted", lambda s, i: F.coalesce(s["h"] == near(i, -1), F.lit(False)) | F.coalesce(s["h"] == near(i, 1), F.lit(False))),
                    lambda s: s["i"],
                )
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.coalesce(
                F.aggregate(
                    F.transform("__starts", lambda p, k: F.least(F.lit(WINDOW), p - F.get(F.col("__starts"), k - 1))),
                    F.lit(0).cast("long"),
                    lambda total, words_added: total + words_added,
                ),
                F.lit(0).cast("long"),
            ),
        )
        .drop(*_PRIVATE)
    )


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds clean_text, the text without its failed lines, and lost_share, the share of its characters in them."""
    lines = F.split(F.col(text), "\n")
    return (
        docs.withColumn("__good", F.filter(lines, lambda line: failed_line_rule(line).isNull()))
        .withColumn("clean_text", F.array_join("__good", "\n"))
        .withColumn("lost_share", F.coalesce(1 - F.length("clean_text") / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)))
        .drop(*_PRIVATE)
    )


def judge_documents(docs: DataFrame, text: str = "text", max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """``docs`` with the text counts, clean_text, lost_share, base_failed and kept.

    ``base_failed``: under ten words, or over a fifth of the words repeated.
    ``kept``: neither that nor more than ``max_lost_share`` of the text lost.
    Store the result before filtering on these columns, or use ``quality_filter``:
    Spark would push the filter below the counts and repeat their expressions.
    """
    counted = clean_lines(with_text_counts(docs, text), text)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("lost_share") <= max_lost_share))


def quality_filter(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with the columns of ``docs`` as they are but for the failed lines taken out of the text."""
    judged = judge_documents(docs.select(F.struct("*").alias("__row"), F.col(text).alias("__text")), "__text")
    # Exploding leaves rejected rows out; a filter would be pushed below the counts and repeat their expressions.
    kept = judged.withColumn("__kept", F.explode(F.when(F.col("kept"), F.array(F.lit(True)))))
    return kept.select(*(F.col("clean_text").alias(c) if c == text else F.col("__row")[c].alias(c) for c in docs.columns))
