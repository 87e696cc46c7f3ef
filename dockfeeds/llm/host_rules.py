"""Quality rules per document, and verdicts on hosts whose documents keep failing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WHITE_SPACE, stored

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, also where ``use`` reads it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """How many words lie in a stretch of ``WINDOW`` words that occurs twice or more in the text.

    Stretches are compared by 64-bit hash. Texts whose hashes are all different stop there; others
    sort (hash, place), mark the places whose neighbour has the same hash, and add up what each
    marked stretch covers beyond the one before it.
    """
    hashes = F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))
    )

    def covered(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def marked(s: Column) -> Column:
            last = F.size(s) - 1
            return F.array_sort(
                F.transform(
                    F.filter(
                        F.transform(s, lambda x, k: F.struct(x["i"].alias("i"), (
                            ((k > 0) & (F.get(s, k - 1)["h"] == x["h"]))
                            | ((k < last) & (F.get(s, k + 1)["h"] == x["h"]))
                        ).alias("twice"))),
                        lambda x: x["twice"],
                    ),
                    lambda x: x["i"],
                )
            )

        return _let(
            _let(placed, marked),
            lambda at: F.aggregate(
                F.transform(
                    at,
                    lambda x, k: F.when(k == 0, F.lit(WINDOW)).otherwise(F.least(F.lit(WINDOW), x - F.get(at, k - 1))),
                ),
                F.lit(0),
                lambda total, x: total + x,
            ),
        )

    counted = _let(
        hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))
    )
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(counted)


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are runs of characters other than space and ``\\t`` to ``\\r``. ``n_dup_lines`` counts lines
    with a word that equal an earlier line; ``n_repeat_words`` counts words inside 8-word stretches
    that occur more than once. Columns of these names are replaced; a null text measures 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    worded = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    words = F.filter(F.split(text, WORD_GAP, -1), lambda w: w != "")
    counts = _let(
        words,
        lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeat_words(w).cast("long").alias("repeated")),
    )
    lines = _let(worded, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    kept = [c for c in docs.columns if c not in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return docs.select(
        *[F.col(f"`{c}`") for c in kept],
        F.inline(F.array(F.struct(
            counts.alias("counts"),
            F.char_length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
            (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            lines.alias("n_dup_lines"),
        ))),
    ).select(
        *[F.col(f"`{c}`") for c in kept],
        F.col("counts.n").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.col("counts.repeated").alias("n_repeat_words"),
    )


def host_verdicts(checked: DataFrame, host_col: str, failed_col: str, max_failure_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and ``host_failed``.

    The prior is a beta distribution fitted by moments to all hosts' failure rates, weighted by
    their documents: a host with a few documents stays near the common rate, a large host is judged
    by its own. Hosts fail above ``max_failure_rate``. Null hosts form one host of their own. Where
    hosts differ no more than chance explains, the prior weighs as much as a mean host.
    """
    hosts = checked.groupBy(F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col(failed_col).cast("long")).alias("failures")
    )
    rate = F.col("failures") / F.col("documents")
    total = hosts.agg(
        F.sum("documents").alias("n"),
        F.sum("failures").alias("f"),
        F.sum(F.col("documents") * rate * rate).alias("squares"),
        F.count(F.lit(1)).alias("hosts"),
    ).first()
    mean, weight = _prior(total["n"] or 0, total["f"] or 0, total["squares"] or 0.0, total["hosts"])
    shrunk = (F.col("failures") + mean * weight) / (F.col("documents") + weight)
    return hosts.select(
        "host", "documents", "failures", shrunk.alias("failure_rate"), (shrunk > max_failure_rate).alias("host_failed")
    )


def _prior(documents: int, failures: int, squares: float, hosts: int) -> tuple[float, float]:
    """Mean and weight (in documents) of the beta prior, by moments over all hosts."""
    if not documents:
        return 0.0, 1.0
    mean, per_host = failures / documents, documents / hosts
    noise = mean * (1 - mean)
    # Variance between hosts beyond what drawing that many documents explains.
    extra = squares / documents - mean * mean - noise / per_host
    if extra <= 0:
        return mean, max(per_host, 1.0)
    return mean, max(noise / extra - 1, 1.0)


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_failure_rate: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Every document's measures, whether it fails the base rules, and whether it is kept.

    ``base_failed`` is true below ``min_words`` words or when over ``max_repeat_percent`` of the words
    repeat. ``kept`` needs a document that passes on a host that passes (see ``host_verdicts``). The
    result holds the id, the measures, ``host``, ``failure_rate`` and both verdicts, one row per input
    row; texts are measured once and not shuffled. Null texts have no words and fail.
    """
    slim = docs.select(F.col(id_col), F.col(host_col).alias("host"), F.col(text_col).alias("text_to_measure"))
    measured = text_measures(slim, "text_to_measure").drop("text_to_measure")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    checked = stored(measured.withColumn("base_failed", failed), "quality-measures")
    verdicts = host_verdicts(checked, "host", "base_failed", max_failure_rate).select(
        F.col("host").alias("judged_host"), "failure_rate", "host_failed"
    )
    return (
        checked.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host")), "left")
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(F.col("host_failed"), F.lit(False)))
        .drop("judged_host", "host_failed")
    )
