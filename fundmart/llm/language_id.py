"""Identifying the language of web pages by fusing evidence.

Four kinds of evidence are combined by Bayes' rule: how likely each language
makes the page's text, the language its markup declares, and the languages of
its host and of its address suffix. What a declaration or a host says is
learnt from the pages themselves: grouped counts of what their text alone
suggests. A host's prior is smoothed by that of its parent domain, this by its
suffix's, and this by that of all pages, so a host with few pages leans on its
neighbours and one with many on itself.

The text model counts character trigrams on a bounded sample of documents of
known language. Pages are read once; from then on only a few numbers a page
are stored and joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmart.llm.common import column, picked, raw_bytes
from fundmart.llm.html_extraction import best_container, host_of, main_text, parse
from fundmart.session import stored

BUCKETS = 1 << 16
MAX_ROWS = 20_000
EVIDENT = 60.0  # trigrams of a text depend on each other: a long one weighs as much as so many independent ones
SMOOTHING = 5.0  # pages that a parent level counts for

_DECLARED = regex.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]{2,3})\b", regex.I)


def trigrams(text: bytes) -> np.ndarray:
    """The bucket of every run of three bytes, ASCII in lower case and white space as one kind."""
    b = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8).astype(np.uint32)
    return ((b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA77 + b[2:] * 0xC2B2AE3D) & 0xFFFFFFFF) >> 16


@dataclass(frozen=True)
class TextModel:
    """Log-probability of each trigram bucket in each language."""

    languages: list[str]
    rates: np.ndarray

    def evidence(self, text: bytes) -> np.ndarray:
        """Log-likelihood of the text in each language, as if of at most EVIDENT independent trigrams."""
        found = trigrams(text)
        if not text.strip():
            return np.zeros(len(self.languages))
        return self.rates[:, found].mean(axis=1) * (len(found) / (1 + len(found) / EVIDENT))


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", max_rows: int = MAX_ROWS) -> TextModel:
    """Count trigrams by language on all documents of known language, or about ``max_rows`` picked by a hash of the text."""
    known = docs.select(column(lang_col).alias("lang"), column(text_col).alias("text")).dropna()
    share = min(1.0, max_rows / max(known.count(), 1))
    sample = known.where(picked("text", share))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), raw_bytes(batch.column("text")), strict=True):
                counts[lang] = counts.get(lang, 0) + np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, found in counts.items():
            held = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(held)), pa.array(held, pa.int32()), pa.array(found[held])], ["lang", "bucket", "n"])

    counts = sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] += counts["n"]
    return TextModel(languages, np.log(table / table.sum(axis=1, keepdims=True)))


def _read_pages(model: TextModel):
    """Column function of a page: declared language and evidence of its text."""

    def read(html: pa.Array) -> pa.Array:
        rows = []
        for source in html.to_pylist():
            page = parse(source or "")
            best = best_container(page)
            evidence = model.evidence(main_text(page, best.path if best else None).encode())
            declared = _DECLARED.search(source or "")
            guess = int(evidence.argmax()) if evidence.any() else None
            rows.append({"declared": declared[1].lower() if declared else "", "evidence": evidence.tolist(), "guess": guess})
        return pa.array(rows, pa.struct({"declared": pa.string(), "evidence": pa.list_(pa.float64()), "guess": pa.int32()}))

    return F.arrow_udf(read, "declared string, evidence array<double>, guess int").asNondeterministic()


def _counts(read: DataFrame, key: str, languages: int) -> DataFrame:
    """(key, n_<key>): for each key the number of pages whose text suggests each language."""
    sums = [F.count(F.when(F.col("guess") == i, 1)).cast("double") for i in range(languages)]
    return read.groupBy(key).agg(F.array(*sums).alias(f"n_{key}"))


def _smoothed(counts: Column, parent: Column) -> Column:
    """Shares of the languages, as if ``SMOOTHING`` more pages had followed the parent's."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
    return F.zip_with(counts, parent, lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING))


def identify_languages(pages: DataFrame, model: TextModel, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, declared, lang, probability) for every page.

    Null and empty pages have no text evidence and follow their host; pages
    without a host share a prior, and so do those that declare no language.
    Repeated rows count as often as they occur. Without any language to choose
    from, lang and probability are null.
    """
    size = len(model.languages)
    host = host_of(column(url_col))
    read = pages.select(column(id_col).alias(id_col), column(url_col).alias(url_col), host.alias("host"), _read_pages(model)(column(html_col)).alias("page"))
    domain = F.regexp_replace("host", r"^[^.]+\.(?=[^.]+\.)", "")
    read = stored(read.select(id_col, url_col, "host", domain.alias("domain"), F.substring_index("host", ".", -1).alias("suffix"), "page.*"))
    if not size:
        return read.select(id_col, url_col, "declared", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))

    total = read.agg(*[F.count(F.when(F.col("guess") == i, 1)) for i in range(size)]).first()
    overall = F.array(*[F.lit((n + 1.0) / (sum(total) + size)) for n in total])
    # One prior for each host, from all levels above it.
    hosts = read.select("host", "domain", "suffix").distinct()
    for key in ("suffix", "domain", "host"):
        hosts = hosts.join(_counts(read, key, size), key)
    prior = _smoothed(F.col("n_host"), _smoothed(F.col("n_domain"), _smoothed(F.col("n_suffix"), overall)))
    priors = stored(hosts.select("host", prior.alias("prior")))
    # How often pages of each language declare what this page declares.
    of_language = F.array(*[F.lit(float(n)) for n in total])
    said = F.zip_with("n_declared", of_language, lambda n, of: (n + 0.5) / (of + 1.0))
    declared = stored(_counts(read, "declared", size).select("declared", said.alias("said")))

    odds = F.zip_with(F.zip_with("evidence", "prior", lambda e, p: e + F.log(p)), "said", lambda o, s: o + F.log(s))
    fused = read.join(priors, "host").join(declared, "declared").withColumn("odds", odds).withColumn("top", F.array_max("odds"))
    probability = 1 / F.aggregate("odds", F.lit(0.0), lambda a, o: a + F.exp(o - F.col("top")))
    names = F.array(*[F.lit(x) for x in model.languages])
    best = F.element_at(names, F.array_position("odds", F.col("top")).cast("int"))
    return fused.select(id_col, url_col, "declared", best.alias("lang"), probability.alias("probability"))
