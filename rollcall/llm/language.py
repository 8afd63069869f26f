"""Language of web pages from several kinds of evidence, combined by Bayes' rule.

The text gives a likelihood for each language, from byte trigrams counted in texts
of known language.  How far the declared markup language can be trusted is
estimated from the pages themselves.  The prior of a page is that of its host,
which leans on that of its address suffix, which leans on that of all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import staged, text_of

#: Trigrams are counted in this many cells, which bounds the model for each language.
CELLS = 1 << 16
#: Trigrams of a text that are looked up at once.
PIECE = 1 << 16
#: Trigrams overlap and repeat, so each counts as this much independent evidence.
EVIDENCE = 0.25
#: Pages' worth of belief that a host takes from its suffix, a suffix from all pages, and a declaration from chance.
PRIOR_PAGES = 5.0

_HIDDEN = r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"


def visible_text(html: Column) -> Column:
    return F.regexp_replace(html, _HIDDEN, " ")


def trigram_cells(text: bytes | None) -> Iterator[np.ndarray]:
    """Cell of each three successive bytes of the letters of a text, with runs of anything else as one blank.

    Long texts come in pieces, so that memory does not grow with what is worked out for each cell.
    """
    letters = b" " + re.sub(rb" +", b" ", (text or b"").lower().translate(_LETTERS)).strip(b" ") + b" "
    for first in range(0, len(letters) - 2, PIECE):
        b = np.frombuffer(letters, np.uint8, min(PIECE + 2, len(letters) - first), first).astype(np.uint32)
        yield ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(16)


_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 32 for c in range(256))


def train_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of ``docs``, and the log probability of each trigram cell in each of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[str, np.ndarray] = {}
            for name, body in zip(batch["lang"].to_pylist(), batch["body"]):
                held = totals.setdefault(name, np.zeros(CELLS, np.int64))
                for cells in trigram_cells(body.as_py()):
                    if len(cells) > CELLS // 8:
                        held += np.bincount(cells, minlength=CELLS)
                    else:
                        np.add.at(held, cells, 1)
            for name, held in totals.items():
                at = np.flatnonzero(held)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(held[at])], ["lang", "cell", "n"])

    known = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).cast("binary").alias("body"))
    counts = known.mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.full((len(names), CELLS), 0.5)
    if names:
        rows = np.searchsorted(np.array(names), np.array(counts["lang"].to_pylist()))
        np.add.at(table, (rows, counts["cell"].to_numpy()), counts["n"].to_numpy())
    return names, np.log(table / table.sum(axis=1, keepdims=True))


def _totals(pages: DataFrame, by: str, size: int) -> DataFrame:
    """Expected pages in each language by ``by``, from the text alone."""
    sums = [F.sum(F.get("belief", F.lit(i))).alias(f"b{i}") for i in range(size)]
    return pages.groupBy(by).agg(*sums).select(F.col(by).alias(f"{by}_"), F.array(*[f"b{i}" for i in range(size)]).alias(f"{by}_pages"))


def _softmax(logs: Column) -> Column:
    """Probabilities from their logarithms up to a constant."""
    scaled = F.transform(F.array(logs), lambda x: F.transform(x, lambda v: F.exp(v - F.array_max(x))))[0]
    return F.transform(F.array(scaled), lambda x: F.transform(x, lambda v: v / F.aggregate(x, F.lit(0.0), lambda a, w: a + w)))[0]


def identify_languages(pages: DataFrame, texts: DataFrame, html: str = "html", url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """``doc``, ``language``, ``probability``, ``text_language``, ``declared``, ``host`` and ``suffix`` for every page.

    ``texts`` holds texts of known language (``text``, ``lang``).  A page without text is
    judged by its declaration and host; one without a url or declaration lacks that
    evidence.  Without any text of known language every language is null.
    """
    names, logs = train_languages(texts)
    size = len(names)
    columns = pages.columns if keep is None else keep
    source = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), visible_text(text_of(html)).cast("binary").alias("body"),
        F.lower(F.nullif(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1), F.lit(""))).alias("declared"),
        F.lower(F.nullif(F.regexp_extract(url, r"^(?:\w+:)?//(?:[^/@]*@)?([^/:?#]+)", 1), F.lit(""))).alias("host"))
    source = source.withColumn("suffix", F.substring_index("host", ".", -1))
    if not size:
        return source.select("doc", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"),
                             F.lit(None).cast("string").alias("text_language"), "declared", "host", "suffix")
    model = pages.sparkSession.sparkContext.broadcast(logs.T.copy())

    @F.arrow_udf("array<double>")
    def likelihood(bodies: pa.Array) -> pa.Array:
        sums = [sum((model.value[cells].sum(axis=0) for cells in trigram_cells(b.as_py())), np.zeros(size)) for b in bodies]
        return pa.array([(EVIDENCE * s).tolist() for s in sums], pa.list_(pa.float64()))

    read_ = staged(source.withColumn("logs", likelihood("body")).drop("body").withColumn("belief", _softmax(F.col("logs"))), "page-languages")
    everywhere = [x or 0.0 for x in read_.agg(*[F.sum(F.get("belief", F.lit(i))) for i in range(size)]).first()]
    share = [(x + 1) / (sum(everywhere) + size) for x in everywhere]
    hosts, suffixes, declared = (_totals(read_, by, size) for by in ("host", "suffix", "declared"))
    joined = (read_.join(hosts, F.col("host") == F.col("host_"), "left").join(suffixes, F.col("suffix") == F.col("suffix_"), "left")
              .join(declared, F.col("declared") == F.col("declared_"), "left"))

    def posterior(i: int) -> Column:
        own = F.col("belief")[i]
        others = lambda level: F.greatest(F.coalesce(F.col(f"{level}_pages")[i] - own, F.lit(0.0)), F.lit(0.0))
        count = lambda level: F.greatest(F.coalesce(F.aggregate(f"{level}_pages", F.lit(0.0), lambda a, x: a + x) - 1, F.lit(0.0)), F.lit(0.0))
        by_suffix = (others("suffix") + PRIOR_PAGES * share[i]) / (count("suffix") + PRIOR_PAGES)
        by_host = (others("host") + PRIOR_PAGES * by_suffix) / (count("host") + PRIOR_PAGES)
        # How much likelier this declaration is in pages of the language than in all pages.
        said = (others("declared") + PRIOR_PAGES * share[i]) / (count("declared") + PRIOR_PAGES) / share[i]
        return F.col("logs")[i] + F.log(by_host) + F.log(said)

    languages = F.array(*[F.lit(n) for n in names])
    pick = lambda beliefs: F.element_at(languages, F.array_position(beliefs, F.array_max(beliefs)).cast("int"))
    fused = joined.withColumn("posterior", _softmax(F.array(*[posterior(i) for i in range(size)])))
    return fused.select("doc", pick(F.col("posterior")).alias("language"), F.array_max("posterior").alias("probability"),
                        pick(F.col("belief")).alias("text_language"), "declared", "host", "suffix")
