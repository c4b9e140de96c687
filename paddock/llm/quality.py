"""Quality rules whose cut-offs follow the data instead of being fixed.

Each document is measured once with built-in functions. Mergeable quantile
sketches then summarise every measure per language and source. What is usual is
read from the lower half of the values, which junk does not reach while it is
less than half of them, and source and whole language count equally, however
many documents they have. A document is dropped when one of its measures lies
far above what is usual, or when it fails one of two fixed rules (too short, or
mostly repeated phrases).

Null text counts as empty: zero in every measure, and it fails. Null languages
and sources form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.durable import saved, small
from paddock.llm.expressions import bound

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SKETCH_K = 400
#: Documents pass up to the median plus so many times its distance from the lower quartile,
#: and never fail for less than the slack: name of the measure -> (distances, slack).
FENCES = {
    "symbols_per_word": (13.0, 0.3),
    "marks_per_word": (13.0, 0.5),
    "capitals_per_char": (13.0, 0.2),
    "repeated_share": (13.0, 0.4),
    "duplicate_line_share": (13.0, 0.5),
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SPACE = r"\\x20\\x09-\\x0D"
#: Three-word windows as pairs of hash and position, in order.
_WINDOWS = f"""sort_array({bound('_words', 'w', """CASE WHEN size(w) < 3 THEN array() ELSE
    transform(sequence(0, size(w) - 3), i -> struct(xxhash64(w[i], w[i + 1], w[i + 2]) AS h, i AS i)) END""")})"""
#: Positions of the windows that occur more than once, in order.
_STARTS = f"""array_sort({bound(_WINDOWS, 's', """transform(
    filter(s, (x, k) -> (k > 0 AND s[k - 1].h = x.h) OR (k < size(s) - 1 AND s[k + 1].h = x.h)), x -> x.i)""")})"""


def measure(docs: DataFrame) -> DataFrame:
    """``doc`` (the whole input row), the counts in ``MEASURES`` and the ratios in ``FENCES``.

    ``n_repeat_words`` counts words inside three-word windows found twice or more in the text.
    """
    return (
        docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("_text"))
        .selectExpr("*", f"array_remove(split(_text, '[{_SPACE}]+'), '') AS _words",
                    f"filter(split(_text, '\\n'), line -> line RLIKE '[^{_SPACE}]') AS _lines")
        .selectExpr(
            "doc",
            "CAST(size(_words) AS BIGINT) AS n_words",
            "CAST(length(array_join(_words, '')) AS BIGINT) AS word_chars",
            "CAST(length(_text) - length(regexp_replace(_text, '[#*$%&|<>]', '')) AS BIGINT) AS n_symbols",
            "CAST(size(_lines) - size(array_distinct(_lines)) AS BIGINT) AS n_dup_lines",
            f"""CAST(aggregate({_STARTS}, named_struct('n', 0, 'end', 0),
               (a, i) -> named_struct('n', a.n + i + 3 - greatest(a.end, i), 'end', i + 3)).n AS BIGINT)
               AS n_repeat_words""",
            "size(_lines) AS _n_lines",
            r"length(_text) - length(regexp_replace(_text, '[!-/:-@\\[-`{-~]', '')) AS _marks",
            "length(_text) - length(regexp_replace(_text, '[A-Z]', '')) AS _capitals",
        )
        .selectExpr(
            "doc", *MEASURES,
            "n_symbols / greatest(n_words, 1) AS symbols_per_word",
            "_marks / greatest(n_words, 1) AS marks_per_word",
            "_capitals / greatest(word_chars, 1) AS capitals_per_char",
            "n_repeat_words / greatest(n_words, 1) AS repeated_share",
            "n_dup_lines / greatest(_n_lines, 1) AS duplicate_line_share",
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words AS base_failed",
        )
    )


def limits(measured: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source``, the largest usual value of every measure, as ``max_<measure>``.

    ``measured`` has those two columns, ``base_failed`` and the measures. Sketches merge, so
    each task sends one per group however many documents a group has.
    """
    # a condition on each value, not a filter: that would be moved up and measure every text twice
    usual = {m: F.expr(f"IF(base_failed, NULL, {m})") for m in FENCES}
    groups = saved(measured.groupBy("lang", "source").agg(
        F.expr("count_if(NOT base_failed)").alias("n"), *(F.kll_sketch_agg_double(v, F.lit(SKETCH_K)).alias(m) for m, v in usual.items())
    ).filter("n > 0"))
    languages = groups.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in FENCES))
    both = groups.join(languages, groups["lang"].eqNullSafe(languages["lang"])).drop(languages["lang"])

    def fence(m: str) -> str:
        distances, slack = FENCES[m]
        low, middle = (f"(kll_sketch_get_quantile_double({m}, {q}D) + kll_sketch_get_quantile_double(all_{m}, {q}D)) / 2"
                       for q in (0.25, 0.5))
        return f"{middle} + greatest({distances}D * ({middle} - {low}), {slack}D) AS max_{m}"

    return both.selectExpr("lang", "source", *map(fence, FENCES))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with ``kept``; a document of a group without limits is judged by the fixed rules."""
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    usual = " AND ".join(f"coalesce({m} <= max_{m}, true)" for m in FENCES)
    joined = measured.join(
        small(limits), measured["lang"].eqNullSafe(limits["_lang"]) & measured["source"].eqNullSafe(limits["_source"]), "left")
    return joined.withColumn("kept", F.expr(f"IF(base_failed, false, {usual})")).select(*measured.columns, "kept")


def verdicts(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the counts, ``base_failed``, ``kept`` and the ratios."""
    measured = saved(measure(docs).selectExpr("doc.doc_id", "doc.lang", "doc.source", *MEASURES, "base_failed", *FENCES))
    return judge(measured, limits(measured)).select("doc_id", *MEASURES, "base_failed", "kept", *FENCES)


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    measured = measure(docs).selectExpr("doc", "doc.lang", "doc.source", "base_failed", *FENCES)
    return judge(measured, limits(measured.drop("doc"))).filter("kept").select("doc.*")
