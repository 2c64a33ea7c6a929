"""Quality rules with verdicts on whole hosts.

Every document is measured with built-in functions only.  The share of a
host's documents that break a rule says more than one document does, but a
host with three documents says little: its failure rate is shrunk towards the
rate of all hosts by a beta prior fitted to them.  A host that stays above the
limit with confidence loses all its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bind, stored, text_or_empty, words_of, written

REPEAT_WINDOW = 8

# The share of a host's documents that may break each rule.
RULES = ("too_short", "repetitive", "symbol_heavy", "copied_lines")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside windows that occur at least twice in the same text."""

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda at, k: F.least(
                F.lit(window), at - F.coalesce(F.get(starts, k - 1), at - window)
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda x, k: (F.get(ordered, k - 1)["h"] == x["h"])
            .eqNullSafe(True)
            | (F.get(ordered, k + 1)["h"] == x["h"]).eqNullSafe(True),
        )
        return bind(F.sort_array(F.transform(twice, lambda x: x["at"])), covered)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at")))
        return F.when(
            F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)
        ).otherwise(bind(F.sort_array(placed), repeats))

    def windows(hashed: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(hashed) - (window - 1)),
            lambda at: F.xxhash64(F.slice(hashed, at, window)),
        )

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(
        bind(hashed, lambda h: bind(windows(h), count))
    )


def measures(text: Column) -> Column:
    """A struct of counts over a text: words, characters in words, symbols,
    repeated lines and words in repeated windows."""
    lines = F.filter(
        F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    repeated_lines = bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return bind(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            repeated_lines.cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def broken_rules(m: Column, min_words: int, max_repeat_percent: int) -> dict[str, Column]:
    """Which of ``RULES`` a text with the measures ``m`` breaks."""
    broken = (
        m["n_words"] < min_words,
        100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"],
        10 * m["n_symbols"] > m["word_chars"],
        2 * m["n_dup_lines"] > m["n_words"],
    )
    return dict(zip(RULES, broken))


def keep_good(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns.

    Texts are measured twice, once for the hosts and once to filter, so that
    they need not be shuffled or stored in between.
    """
    measured = docs.select(F.col(host).alias("host"), measures(text_or_empty(text)).alias("m"))
    rules = broken_rules(F.col("m"), min_words, max_repeat_percent)
    flags = measured.select("host", *[column.alias(rule) for rule, column in rules.items()])
    bad = written(rejected_hosts(flags, max_host_rate), "rejected-hosts")
    failed = bind(
        measures(text_or_empty(text)),
        lambda m: F.exists(
            F.array(*list(broken_rules(m, min_words, max_repeat_percent).values())[:2]),
            lambda broken: broken,
        ),
    )
    return docs.where(~failed).join(bad, docs[host].eqNullSafe(bad["bad_host"]), "left_anti")


def judge(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_host_rate: float = 0.5,
    carry: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Measure every row of ``docs`` and decide whether to keep it.

    Returns the columns ``carry``, the measures, ``base_failed`` (the text is
    too short or repeats itself) and ``kept``: false where the text failed or
    its host is rejected.  One row per input row.  A null text counts as empty
    and so fails; rows with a null host form one host; other columns of
    ``docs`` are ignored.  An empty table gives an empty result.
    """
    measured = stored(
        docs.select(
            *[F.col(c).alias(f"carry_{c}") for c in carry],
            F.col(host).alias("host"),
            measures(text_or_empty(text)).alias("m"),
        ).select(
            *[f"carry_{c}" for c in carry],
            "host",
            "m.*",
            *[
                broken.alias(rule)
                for rule, broken in broken_rules(F.col("m"), min_words, max_repeat_percent).items()
            ],
        )
    )
    rejected = rejected_hosts(measured, max_host_rate).withColumn("host_rejected", F.lit(True))
    base_failed = F.col("too_short") | F.col("repetitive")
    return (
        measured.join(rejected, measured["host"].eqNullSafe(rejected["bad_host"]), "left")
        .select(
            *[F.col(f"carry_{c}").alias(c) for c in carry],
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            base_failed.alias("base_failed"),
            (~base_failed & F.col("host_rejected").isNull()).alias("kept"),
        )
    )


def rejected_hosts(measured: DataFrame, max_rate: float) -> DataFrame:
    """Hosts of which a rule's shrunk failure rate exceeds ``max_rate``.

    The prior of a rule is the beta distribution with the mean and variance of
    the hosts' own rates, each host weighted by its documents.  A host is
    rejected when its posterior mean less two standard deviations is still
    above the limit.
    """
    hosts = stored(measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(rule).cast("long")).alias(rule) for rule in RULES],
    ))
    # One row whatever the input: a few sums over all hosts.
    total = hosts.agg(
        F.sum("n").alias("n"),
        *[F.sum(rule).alias(rule) for rule in RULES],
        *[F.sum(F.col(rule) * F.col(rule) / F.col("n")).alias(f"{rule}_sq") for rule in RULES],
    ).first()
    tests = []
    for rule in RULES:
        a, b = beta_prior(total["n"], total[rule], total[f"{rule}_sq"])
        post_a, post_n = F.col(rule) + a, F.col("n") + (a + b)
        mean = post_a / post_n
        spread = F.sqrt(mean * (1 - mean) / (post_n + 1))
        tests.append(mean - 2 * spread > max_rate)
    bad = tests[0]
    for test in tests[1:]:
        bad = bad | test
    return hosts.where(bad).select(F.col("host").alias("bad_host"))


def beta_prior(n: int | None, failures: int | None, squares: float | None) -> tuple[float, float]:
    """Beta parameters by the method of moments; flat without any variation."""
    if not n or not failures or failures == n:
        return 1.0, 1.0
    mean = failures / n
    variance = squares / n - mean * mean
    if variance <= 0:
        return 100.0 * mean, 100.0 * (1 - mean)
    strength = min(max(mean * (1 - mean) / variance - 1, 2.0), 1000.0)
    return mean * strength, (1 - mean) * strength
