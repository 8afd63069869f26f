"""Quality rules per document and per host.

Each document is judged by simple text rules.  Failures are then totalled by host,
each host's failure rate is shrunk towards the other hosts' by a beta prior fitted
to them, and the host's verdict is joined back: in a distrusted host a document
must pass every rule, elsewhere only the base rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WORD, staged, text_of

WINDOW = 8
SYMBOLS = r"#*$%&|<>"
#: A host's documents are dealt over so many parts when they meet its verdict.
HOST_PARTS = 64


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more, from the hashes in word order."""
    def neighbours(entries: Column) -> Column:
        return F.filter(entries, lambda e, k: (e["h"] == F.get(entries, k - 1)["h"]) | (e["h"] == F.get(entries, k + 1)["h"]))

    entries = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.sort_array(F.transform(_let(entries, neighbours), lambda e: e["i"]))
    zero = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(starts, zero, lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc`` (the input row) with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    ``n_lines`` counts lines with a word; ``n_dup_lines`` those equal to an earlier
    one; ``n_repeat_words`` the words in 8-word windows found twice or more in the
    text.  Null text has no words and zero everywhere.
    """
    split = docs.select(F.struct("*").alias("doc"), text_of(text).alias("t")).select(
        "doc", "t", F.regexp_extract_all("t", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("t", "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    counted = split.select(
        "doc", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("t", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(windows, F.array().cast("array<bigint>")).alias("hashes"))
    repeats = F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), _repeated_words(F.col("hashes"))).otherwise(0)
    return counted.withColumn("n_repeat_words", repeats.cast("long")).drop("hashes")


def document_rules(stats: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short, or mostly repetition) and ``failed`` (any rule at all)."""
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    more = ((length < 3) | (length > 10) | (10 * F.col("n_symbols") > F.col("n_words"))
            | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines")))
    return stats.withColumns({"base_failed": base, "failed": base | more})


def host_verdicts(judged: DataFrame, host: str = "host", max_rate: float = 0.5) -> DataFrame:
    """(host, n_docs, n_failed, rate, distrusted): failure rates shrunk by an empirical beta prior.

    The prior's mean and weight come from the spread of the hosts' own rates (method
    of moments), so a host with few documents needs more than a few failures before
    its rate passes ``max_rate``.  Rows without a host belong to none and are left out.
    """
    hosts = judged.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if("failed").alias("n_failed"))
    raw = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(F.avg(raw).alias("m"), F.var_samp(raw).alias("v")).first()
    mean = min(max(moments["m"] or 0.0, 1e-3), 1 - 1e-3)
    spread = moments["v"] or 0.0
    weight = min(max(mean * (1 - mean) / spread - 1, 2.0), 1000.0) if spread else 1000.0
    rate = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("rate", rate).withColumn("distrusted", F.col("rate") > max_rate)


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", keep: list[str] | None = None) -> DataFrame:
    """``doc`` with the statistics, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``doc`` holds the columns named in ``keep`` (all of them when not given).  A
    document without a host is judged by the base rules alone.  Repeated rows are
    judged alike; an empty table gives an empty result.
    """
    stats = document_rules(text_statistics(docs, text)).withColumn("host", F.col(f"doc.{host}"))
    if keep is not None:
        stats = stats.withColumn("doc", F.struct(*[F.col(f"doc.{c}") for c in keep]))
    # Stored, so that no filter on the verdict is pushed below the rules and runs them many times over.
    judged = staged(stats, "document-rules")
    # Only documents with a minor flaw depend on their host; a host's documents meet its verdict in many tasks.
    minor = F.col("failed") & ~F.col("base_failed")
    bad = host_verdicts(judged).where("distrusted").select("host", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("part"), F.lit(True).alias("distrusted"))
    flawed = judged.where(minor).withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(HOST_PARTS)).cast("int")).join(bad, ["host", "part"], "left")
    settled = judged.where(~minor).withColumn("kept", ~F.col("base_failed"))
    return settled.unionByName(flawed.withColumn("kept", F.col("distrusted").isNull()).drop("part", "distrusted")).drop("failed", "host")
