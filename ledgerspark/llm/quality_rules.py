"""Quality rules: a table of thresholds compiled into one Spark projection.

All measures are built-in column expressions, so a scan of the texts needs no
shuffle and no Python. Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import make_room

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "be", "for", "have", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "with",
    "als", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "ce", "dans", "de", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "con", "del", "el", "es", "lo", "los", "las", "no", "para", "por", "se", "su", "y",
)


@dataclass(frozen=True)
class Rule:
    """``ratio`` must lie between ``least`` and ``most`` in texts of at least ``from_words`` words."""

    ratio: str
    least: float | None = None
    most: float | None = None
    from_words: int = 1


RULES = (
    Rule("mean_word_chars", least=2.0, most=20.0, from_words=20),
    Rule("symbols_per_word", most=0.25, from_words=20),
    Rule("dup_line_ratio", most=0.5, from_words=20),
    Rule("stop_word_ratio", least=0.01, from_words=100),
)


def with_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that rules refer to. A NULL text counts as an empty one.

    ``n_repeat_words`` counts the words lying in any run of five words that
    occurs twice or more in the text, the first occurrence included; runs are
    compared by a 64-bit hash. Columns of the measures' names are replaced; names
    that start with two underscores are left out.
    """
    df = make_room(df)
    body = F.coalesce(F.col(text), F.lit(""))
    df = df.withColumns(
        {
            "__words": F.regexp_extract_all(body, F.lit(WORD), F.lit(0)),
            "__lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)),
            "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
        }
    )
    starts = F.sequence(F.lit(0), F.size("__words") - WINDOW)
    runs = F.transform(starts, lambda i: F.struct(F.xxhash64(F.slice("__words", i + 1, WINDOW)).alias("run"), i.alias("at")))
    df = df.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.char_length(F.array_join("__words", "")).cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "__stops": F.size(F.filter("__words", lambda w: F.lower(w).isin(*STOP_WORDS))),
            "__line_count": F.size("__lines"),
            "__runs": F.when(F.size("__words") >= WINDOW, F.sort_array(runs)),
        }
    )
    same = lambda run, i: (F.get("__runs", i - 1)["run"] == run["run"]) | (F.get("__runs", i + 1)["run"] == run["run"])
    again = F.sort_array(F.transform(F.filter("__runs", lambda run, i: F.coalesce(same(run, i), F.lit(False))), lambda run: run["at"]))
    covered = F.aggregate(
        again,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda acc, at: F.struct((acc["words"] + at + WINDOW - F.greatest(at, acc["end"])).alias("words"), (at + WINDOW).alias("end")),
        lambda acc: acc["words"],
    )
    words = F.greatest(F.col("n_words"), F.lit(1))
    return df.withColumns(
        {
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
            "mean_word_chars": F.col("word_chars") / words,
            "symbols_per_word": F.col("n_symbols") / words,
            "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("__line_count"), F.lit(1)),
            "stop_word_ratio": F.col("__stops") / words,
        }
    ).drop("__words", "__lines", "__stops", "__line_count", "__runs")


def verdict(rules: Sequence[Rule] = RULES) -> Column:
    """Compile the table of rules into one Boolean expression: true if no rule is broken."""
    passed = F.lit(True)
    for rule in rules:
        ratio = F.col(rule.ratio)
        inside = F.lit(True)
        if rule.least is not None:
            inside = inside & (ratio >= rule.least)
        if rule.most is not None:
            inside = inside & (ratio <= rule.most)
        passed = passed & ((F.col("n_words") < rule.from_words) | inside)
    return passed


def apply_rules(df: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Add the measures, ``base_failed`` (too short, or too much repeated) and ``kept``.

    Every input row gives one output row; empty and NULL texts fail as too short.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return with_measures(df, text).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))
