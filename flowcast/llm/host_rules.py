"""Quality rules for documents, backed by how often the rules fail on each host."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from flowcast.session import staged

WHITE_SPACE = " \t\n\r\v\f"
SYMBOLS = "#*$%&|<>"
MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"

#: The rules, each as a condition under which a document fails it.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}
#: A document that fails one of these is dropped whatever its host.
BASE_RULES = ("too_short", "repetitive")


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    """Words, code points in words, symbols, repeated lines, words in repeated windows, and lines with a word."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def measures(text: Column) -> Column:
    """``measure`` of a text column, as a struct."""

    @pandas_udf(f"{MEASURES}, n_lines bigint")
    def of(texts: pd.Series) -> pd.DataFrame:
        names = [c.split()[0] for c in MEASURES.split(", ")] + ["n_lines"]
        return pd.DataFrame([measure(t) for t in texts], columns=names, dtype="int64")

    return of(text)


def _shrunk(rule: str, priors: dict) -> Column:
    """Mean of a host's failure rate after seeing its documents, under a beta prior fitted to all hosts.

    The prior has the overall failure rate as its mean; its weight in documents follows from
    how much hosts differ beyond chance.  If they don't, every host has the overall rate.
    """
    mean = priors[f"{rule}_mean"]
    spread = priors[f"{rule}_spread"] - mean * (1 - mean) * priors["inverse"]
    if spread <= 0:
        return F.lit(float(mean))
    weight = max(mean * (1 - mean) / spread - 1, 0.0)
    return (F.col(rule) + mean * weight) / (F.col("n") + weight)


def host_verdicts(measured: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Failure rates per host: ``host, n``, one shrunken rate per rule, and ``host_failed``.

    A host fails if the shrunken failure rate of any rule exceeds ``max_failure_rate``; a
    host with few documents stays near the overall rate and isn't condemned by them alone.
    """
    fails = [F.count_if(F.expr(condition)).alias(rule) for rule, condition in RULES.items()]
    hosts = measured.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("n"), *fails)
    overall = {r: F.sum(r) / F.sum("n") for r in RULES}
    row = hosts.agg(
        F.avg(1 / F.col("n")).alias("inverse"),
        *(overall[r].alias(f"{r}_mean") for r in RULES),
        *(
            (F.avg(F.pow(F.col(r) / F.col("n"), 2)) - 2 * overall[r] * F.avg(F.col(r) / F.col("n")) + F.pow(overall[r], F.lit(2)))
            .alias(f"{r}_spread")
            for r in RULES
        ),
    ).first()
    priors = {k: v or 0.0 for k, v in row.asDict().items()}
    rates = [_shrunk(r, priors).alias(f"{r}_rate") for r in RULES]
    return hosts.select("host", "n", *rates).withColumn(
        "host_failed", F.greatest(*(F.col(f"{r}_rate") for r in RULES), F.lit(0.0)) > max_failure_rate
    )


def judge_documents(
    docs: DataFrame,
    max_failure_rate: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Measures every document and keeps those that pass the base rules and whose host passes all rules.

    Returns one row per input row: ``doc_id``, the measures, ``base_failed``, ``kept`` and
    ``host_failed``.  Null texts count as empty and fail; a document without a host is judged
    by the base rules alone.  Repeated rows count each time; an empty table gives an empty
    result; other columns are not read.

    Texts are measured once.  Failures are summed per host in every task before they are
    shuffled, and only failed hosts are joined back.
    """
    measured = staged(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), measures(F.col(text_col)).alias("m")
        ).select("doc_id", "host", "m.*"),
        "measures",
    )
    failed = host_verdicts(measured, max_failure_rate).where("host_failed").select("host", "host_failed")
    base_failed = F.expr(" OR ".join(f"({RULES[r]})" for r in BASE_RULES))
    return (
        measured.join(failed, "host", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("host_failed", F.coalesce("host_failed", F.lit(False)))
        .select(
            "doc_id",
            *(c.split()[0] for c in MEASURES.split(", ")),
            "base_failed",
            (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"),
            "host_failed",
        )
    )
