"""Quality rules with thresholds learnt per language and source.

Fixed cut-offs fail when a source is unlike the others: a table of prices holds
more symbols than a novel.  Here each (language, source) group gets a mergeable
KLL quantile sketch of every measure.  A document is rejected when a measure
lies far above the group's own middle, in terms of the group's own spread.  The
fewer documents a group has, the more its language's merged sketches count.  The
sketches are small and combine in any order, so one hot source costs no more than
many small ones.

Texts may be NULL or empty: they have no words and fail the base rules.  Repeated
rows are judged like any other; a NULL language or source is a group of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.llm.common import map_texts, stored, texts_of
from courierlens.llm.statistics import COLUMNS, measure_texts


@dataclass(frozen=True)
class Rules:
    """Parameters of the rules.

    A measure is too high above ``median + reach * spread``.  The spread is the way from
    the median to the ``upper`` quantile, and at least what one symbol, line or character
    more makes in a typical text of the group: a single one is never odd.  A group's
    figures are mixed with those of its language, which weigh as many as ``language_rows``
    documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    reach: float = 6.0
    upper: float = 0.9
    language_rows: int = 100


# Each measure with the count that it is a share of: symbols per word, repeated lines
# per line, capitals per character, characters per word.
MEASURES = {
    "symbol_rate": "n_words",
    "dup_line_rate": "n_lines",
    "upper_rate": "word_chars",
    "word_length": "n_words",
}


def _rate(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def with_measures(statistics: DataFrame) -> DataFrame:
    return statistics.withColumns(
        {
            "symbol_rate": _rate("n_symbols", "n_words"),
            "dup_line_rate": _rate("n_dup_lines", "n_lines"),
            "upper_rate": _rate("n_upper", "word_chars"),
            "word_length": _rate("word_chars", "n_words"),
        }
    )


def base_failed(rules: Rules) -> Column:
    """Whether a text is too short or mostly repeats itself, whatever its group."""
    return (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )


def fit_thresholds(statistics: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per (lang, source): the greatest accepted value of every measure.

    Learnt from the documents that pass the base rules.
    """
    measured = with_measures(statistics).where(~base_failed(rules))
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n_rows"),
        *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES),
        *(F.sum(1 / F.greatest(whole, F.lit(1))).alias(f"one_{m}") for m, whole in MEASURES.items()),
    )
    languages = groups.groupBy(F.col("lang").alias("all_lang")).agg(
        F.sum("n_rows").alias("all_n_rows"),
        *(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES),
        *(F.sum(f"one_{m}").alias(f"all_one_{m}") for m in MEASURES),
    )
    joined = groups.join(languages, F.col("lang").eqNullSafe(F.col("all_lang")))

    def mixed(figure: Callable[[str], Column]) -> Column:
        """A figure of the group and of its language, weighted by documents."""
        rows, more = F.col("n_rows"), F.lit(rules.language_rows)
        return (rows * figure("") + more * figure("all_")) / (rows + more)

    def limit(measure: str) -> Column:
        def quantile(rank: float) -> Column:
            return mixed(lambda of: F.kll_sketch_get_quantile_double(F.col(of + measure), F.lit(rank)))

        middle = quantile(0.5)
        one = mixed(lambda of: F.col(f"{of}one_{measure}") / F.col(f"{of}n_rows"))
        return middle + rules.reach * F.greatest(quantile(rules.upper) - middle, one)

    return joined.select("lang", "source", *(limit(m).alias(f"max_{m}") for m in MEASURES))


def judge(statistics: DataFrame, thresholds: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that carry statistics, lang and source."""
    limits = thresholds.withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    joined = with_measures(statistics).join(
        limits,
        F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source")),
        "left",
    )
    within = F.lit(True)
    for measure in MEASURES:
        within = within & (F.col(measure) <= F.col(f"max_{measure}"))
    return joined.withColumn("base_failed", base_failed(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True))
    )


def quality_verdicts(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Statistics and verdict of each document; the texts are read once."""
    spark = docs.sparkSession
    texts = texts_of(docs, "lang", "source")
    statistics = stored(
        spark, map_texts(texts, COLUMNS, measure_texts, "doc_id bigint, lang string, source string"), "statistics"
    )
    return judge(statistics, stored(spark, fit_thresholds(statistics, rules), "thresholds"), rules)


def passing_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that pass the rules, with all their columns.

    The texts are measured twice, once for the thresholds and once to filter, so
    that no text is shuffled: the thresholds are a small table beside the scan.
    """
    spark = docs.sparkSession
    measured = texts_of(docs, "lang", "source")
    thresholds = stored(
        spark,
        fit_thresholds(map_texts(measured, COLUMNS, measure_texts, "lang string, source string"), rules),
        "thresholds",
    )
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), *(F.col(c).cast("string").alias(c) for c in ("text", "lang", "source"))
    )
    kept = f"row {rows.schema['row'].dataType.simpleString()}, lang string, source string"
    return judge(map_texts(rows, COLUMNS, measure_texts, kept), thresholds, rules).where("kept").select("row.*")
