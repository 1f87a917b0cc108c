"""Splitting a corpus into shards of near-equal bytes by histogram sort.

Documents are ordered by a hash of their text, then of their id. Splitters
that cut this order into equal shares of bytes are found by counting: each
pass sums the exact bytes below candidate boundaries in every partition, then
looks closer only where a splitter still lies, until all are within the
tolerance. The documents themselves are exchanged once, when the splitters
are known. Equal texts lie next to each other and share a shard, unless there
are so many that a shard could not hold them.
"""

from __future__ import annotations

import math
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmart.llm.common import packed, with_columns
from fundmart.session import stored

DIGIT_BITS = 10
DIGITS = 6  # of each of the two hashes
ROW_OVERHEAD = 8  # bytes a stored row takes beside its text


def _digits() -> list[Column]:
    """The sort key, from its most to its least significant digit."""
    mask = (1 << DIGIT_BITS) - 1
    return [
        F.shiftright(half, DIGIT_BITS * (DIGITS - 1 - i)).bitwiseAND(F.lit(mask)).cast("int") for half in ("by_text", "by_row") for i in range(DIGITS)
    ]


def find_splitters(sizes: DataFrame, shards: int, tolerance: float, copies_share: float) -> list[tuple[int, int]]:
    """Keys (by_text, by_row) at which shards 1, 2, ... begin.

    ``sizes`` holds by_text, by_row and size. Copies of one text are kept
    together while they fill no more than ``copies_share`` of a shard; a larger
    group is cut within the tolerance. A pass returns at most
    2 ** DIGIT_BITS counts for each open splitter, whatever the corpus.
    """
    digits = _digits()
    open_: dict[tuple[int, ...], list[tuple[int, float]]] = {(): []}
    found: dict[int, tuple[int, ...]] = {}
    for depth, digit in enumerate(digits):
        known = digits[:depth]
        inner = sizes
        if depth:
            # Only the intervals in which a splitter lies; there are fewer of them than shards.
            at = F.concat_ws(".", *known)
            inner = sizes.where(at.isin([".".join(map(str, k)) for k in open_]))
        counts = inner.groupBy(*[d.alias(f"d{i}") for i, d in enumerate([*known, digit])]).agg(F.min("by_text") == F.max("by_text"), F.sum("size"))
        bins = sorted(tuple(r) for r in counts.collect())
        if not depth:
            total = sum(b[-1] for b in bins)
            share = total / shards
            open_[()] = [(s, s * share) for s in range(1, shards)]
        closer: dict[tuple[int, ...], list[tuple[int, float]]] = {}
        for prefix, inside in groupby(bins, key=lambda b: b[:-3]):
            inside = list(inside)
            for shard, target in open_[prefix]:
                below = 0
                for *key, copies, size in inside:
                    if below + size >= target:
                        break
                    below += size
                over = below + size - target
                if min(target - below, over) <= tolerance * share or (copies and size <= copies_share * share) or depth == len(digits) - 1:
                    # The nearer edge of the interval is the boundary.
                    found[shard] = (*key[:-1], key[-1] + (over < target - below))
                else:
                    closer.setdefault(tuple(key), []).append((shard, target - below))
        open_ = closer
        if not open_:
            break

    def halves(key: tuple[int, ...]) -> tuple[int, int]:
        whole = 0
        for i in range(len(digits)):
            whole = (whole << DIGIT_BITS) + (key[i] if i < len(key) else 0)
        return divmod(whole, 1 << (DIGIT_BITS * DIGITS))

    return [halves(found[s]) for s in sorted(found)]


def shard_by_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 24, tolerance: float = 0.001, copies_share: float = 0.05, rows_per_task: int = 2000
) -> DataFrame:
    """Add size, text_crc32, shard (from 0) and slot (gapless from 0 in each shard).

    size is the UTF-8 bytes of the text plus 8; a null text has no bytes and
    the checksum of an empty one. Each end of a shard lies within ``tolerance``
    of its exact place, as a share of the mean shard, or within half a row or
    half a small group of copies if that is more.
    Rows that repeat both id and text stay in one shard and get slots of their
    own. An empty table stays empty. Columns of the same names are replaced.
    """
    key = (1 << (DIGIT_BITS * DIGITS)) - 1
    text = F.coalesce("text", F.lit(""))
    rows = packed(docs, id_col, text_col).select(
        "row",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
        F.xxhash64(text, F.lit("text")).bitwiseAND(F.lit(key)).alias("by_text"),
        F.xxhash64("id", "h", F.lit("row")).bitwiseAND(F.lit(key)).alias("by_row"),
    )
    sizes = stored(rows.select("by_text", "by_row", "size"))
    splitters = find_splitters(sizes, shards, tolerance, copies_share)
    shard = F.lit(0)
    for text_key, row_key in splitters:
        shard += ((F.col("by_text") > text_key) | ((F.col("by_text") == text_key) & (F.col("by_row") >= row_key))).cast("int")

    # A shard is numbered in parts of bounded size, each from where the parts before it end.
    parts = max(1, math.ceil(sizes.count() / (shards * rows_per_task)))
    part = F.pmod("by_row", F.lit(parts)).cast("int")
    numbers = sizes.groupBy(shard.alias("shard"), part.alias("part")).count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbers = numbers.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("by_row", "by_text")
    placed = rows.withColumn("shard", shard).withColumn("part", part).withColumn("place", F.row_number().over(within))
    placed = placed.join(numbers, ["shard", "part"])
    return with_columns(
        placed, size=F.col("size"), text_crc32=F.col("crc"), shard=F.col("shard"), slot=(F.col("start") + F.col("place") - 1).cast("long")
    )
