"""Removing repeated passages by their lines.

A window is three consecutive lines of a text. Windows are hashed and the
first occurrence of each hash, by document and place, is kept; the lines that
later occurrences cover are removed. As windows overlap, neighbouring repeats
merge into one removed passage, and a single repeated line between fresh ones
stays.

Everything runs on DataFrame functions. Only hashes are shuffled to find the
repeats. A window that a third of the corpus shares is one row per task after
the partial aggregation, and the join that finds its later occurrences meets
one row for it, so Spark can split that key freely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmart.llm.common import packed, same_document, with_columns
from fundmart.session import stored

LINES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _windows(documents: DataFrame) -> DataFrame:
    """(id, h, at, window) for every run of LINES lines that holds more than white space."""
    lines = F.transform(_lines(F.col("text")), lambda x: F.when(F.length(F.trim(x)) > 0, F.xxhash64(x)))
    places = F.sequence(F.lit(1), F.size("lines") - LINES + 1)

    def window(at: Column) -> Column:
        run = [F.element_at("lines", at + i) for i in range(LINES)]
        # Hashing skips nulls, so blank lines need a value to keep their place in the window.
        return F.when(F.coalesce(*run).isNotNull(), F.xxhash64(*[F.coalesce(x, F.lit(0)) for x in run], F.lit(LINES)))

    return (
        documents.select("id", "h", lines.alias("lines"))
        .where(F.size("lines") >= LINES)
        .select("id", "h", F.posexplode(F.transform(places, window)).alias("at", "window"))
        .where(F.col("window").isNotNull())
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove the lines covered by repeated windows; add n_lines and n_removed.

    Texts of fewer than three lines have no window and stay as they are, null
    and empty ones too (a null text has 0 lines). Within a text, too, only the
    first occurrence of a window stays. Rows repeating both id and text are
    one document and keep the same lines. Columns of the same names are
    replaced.
    """
    documents = packed(docs, id_col, text_col)
    windows = _windows(documents)
    place = F.struct("id", "h", "at")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = stored(first.where(F.col("first") != F.col("last")).select("window", "first"))
    later = windows.join(repeated, "window").where(place != F.col("first"))
    # Windows are summed per document as a set of places, at most one for each of its lines.
    covered = later.groupBy("id", "h").agg(F.collect_set("at").alias("places"))
    joined = documents.join(covered, same_document(documents, covered), "left").select(documents["row"], documents["text"], "places")

    gone = F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(at, at + LINES - 1))))
    joined = joined.withColumn("gone", F.coalesce(gone, F.array().cast("array<int>")))
    # Whether a line goes is looked up by place, not searched, so very long texts stay linear.
    marks = F.map_from_arrays("gone", F.transform("gone", lambda _: F.lit(True)))
    kept = F.filter(_lines(F.col("text")), lambda _, at: F.element_at(F.col("marks"), at).isNull())
    joined = joined.withColumn("marks", marks)
    new_text = F.when(F.size("gone") == 0, F.col("text")).otherwise(F.array_join(kept, "\n"))
    return with_columns(
        joined,
        **{text_col: new_text},
        n_lines=F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines(F.col("text")))).cast("long"),
        n_removed=F.size("gone").cast("long"),
    )
