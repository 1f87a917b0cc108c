"""Finding near-duplicate documents with HyperMinHash sketches.

A document is the set of its word shingles. Its sketch has a register per
bucket of shingle hashes, which keeps of the bucket's smallest hash only the
number of leading zeros and a few bits of mantissa. Bands of registers are
hashed, and documents that share a band are candidates. Their similarity is
first estimated from the sketches, corrected for registers that agree by
chance, and then confirmed on the full shingle sets.

No group is ever paired up in full. Documents with equal sets count as one.
Within a band each document is compared with the band's most central one; when these
links have joined most of a band into one component, only documents outside
that component are compared with the rest, by their sketches and in blocks. So
every candidate pair that could still join two components is looked at, but
only likely ones become rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.llm.common import packed, raw_bytes, same_document, shingle_hashes, with_columns, word_hashes
from fundmart.operators.graph import min_label_components
from fundmart.session import stored

BAND_ROWS = 5
MISSED = 1e-6  # chance that a pair at the threshold shares no band
MANTISSA_BITS = 10
CHANCE = 2.0**-MANTISSA_BITS / 3  # that two different smallest hashes give equal registers
SIGMAS = 5  # by how many standard errors an estimate may fall short
BLOCK = 1 << 17  # shingles and sketches of a band compared together, in units of 8 bytes
TOGETHER = 64  # full sets that one document is compared with at a time


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, A-Z lower-cased; of fewer words, their whole sequence."""
    words = text.lower().split()
    return np.unique(shingle_hashes(word_hashes(words), min(size, len(words)))) if words else np.zeros(0, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def sketch(hashes: np.ndarray, registers: int) -> np.ndarray:
    """16-bit registers: leading zeros and mantissa of the smallest hash in each bucket."""
    smallest = np.full(registers, np.iinfo(np.uint64).max, np.uint64)
    bucket = (((hashes >> np.uint64(32)) * np.uint64(registers)) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(smallest, bucket, _mixed(hashes))
    # Buckets that a short text leaves empty take the smallest of all hashes, mixed anew for each.
    empty = np.setdiff1d(np.arange(registers), bucket)
    if len(empty) and len(hashes):
        smallest[empty] = _mixed(hashes[:, None] + _mixed(empty.astype(np.uint64) + np.uint64(1))).min(axis=0)
    mantissa, exponent = np.frexp(smallest.astype(np.float64))
    return ((np.clip(64 - exponent, 0, 63) << MANTISSA_BITS) + ((2 * mantissa - 1) * (1 << MANTISSA_BITS)).astype(np.int64) % (1 << MANTISSA_BITS)).astype("<u2")


def _sketches(batches: Iterator[pa.RecordBatch], size: int, registers: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, same, kept = [], [], []
        for text in raw_bytes(batch.column("text")):
            hashes = shingle_set(text, size)
            sizes.append(len(hashes))
            same.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            kept.append(sketch(hashes, registers).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("h"), pa.array(sizes, pa.int64()), pa.array(same), pa.array(kept)], names)


def estimate(a: bytes, b: bytes) -> float:
    """Jaccard similarity from two sketches, without the share of registers that agree by chance."""
    equal = float(np.mean(np.frombuffer(a, "<u2") == np.frombuffer(b, "<u2")))
    return max(0.0, (equal - CHANCE) / (1 - CHANCE))


def _least(percent: int, registers: int) -> float:
    """The lowest estimate that a pair at the threshold is expected to have."""
    share = percent / 100
    return share - SIGMAS * math.sqrt(share * (1 - share) / registers)


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sketches agree enough to be confirmed."""
    registers = nodes.select("node", "registers")

    def likely_similar(a: pa.Array, b: pa.Array) -> pa.Array:
        found = [estimate(x, y) >= _least(percent, len(x) // 2) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)]
        return pa.array(found, pa.bool_())

    both = pairs.join(registers.toDF("a", "registers_a"), "a").join(registers.toDF("b", "registers_b"), "b")
    return both.where(F.arrow_udf(likely_similar, "boolean")("registers_a", "registers_b")).select("a", "b")


def _confirmed(likely: DataFrame, nodes: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets reach the similarity."""

    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        found, last, other = [], None, None
        for x, y in zip(raw_bytes(a), raw_bytes(b), strict=True):
            if y != last:  # many rows in a row meet the same text
                last, other = y, shingle_set(y, size)
            own = shingle_set(x, size)
            common = len(np.intersect1d(own, other, assume_unique=True))
            found.append(100 * common >= percent * (len(own) + len(other) - common))
        return pa.array(found, pa.bool_())

    likely = stored(likely)
    wanted = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "id", "h"), "node")
    texts = documents.join(wanted, same_document(documents, wanted))
    texts = stored(texts.select("node", "text"))
    both = likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return stored(both.where(F.arrow_udf(similar, "boolean")("text_a", "text_b")).select("a", "b").distinct())


def _components(links: DataFrame) -> DataFrame:
    """(node, label) for every node that has a link."""
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return min_label_components(links.toDF("src", "dst"), nodes)


def _first_pairs(shared: DataFrame) -> DataFrame:
    """Each document with the most central one of each of its bands.

    The document that shares most bands with others is most central: copies
    with changes of their own are closer to their original than to each other.
    """
    central = shared.groupBy("node").agg(F.sum("members").alias("met"))
    ranked = shared.join(central, "node").select("band", "node", "met")
    heads = ranked.groupBy("band").agg(F.max(F.struct("met", "node")).alias("head"))
    pairs = shared.join(heads, "band").select(F.col("node").alias("a"), F.col("head.node").alias("b"))
    return pairs.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _similar(own: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other full shingle sets reach the similarity with ``own``."""
    sizes = np.array([len(o) for o in others])
    joined = np.concatenate(others)
    held = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
    common = np.add.reduceat(held, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * common >= percent * (len(own) + sizes - common)


def _joining(numbers: pa.Array, left: pa.Array, right: pa.Array, percent: int) -> pa.Array:
    """For two blocks of one band, confirmed links that join all components which any link between the blocks joins.

    Each pair is looked at once: in the first band that the two share, and from
    the document with the larger number if both are outside the main component.
    Pairs that earlier links have joined already need no look.
    """

    def block(row: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        node, label, outside, registers, shingles = row.values.flatten()
        sets = [np.frombuffer(s, np.uint64) for s in shingles.to_pylist()]
        return np.asarray(node), np.asarray(label), np.asarray(outside), np.frombuffer(b"".join(registers.to_pylist()), "<u2").reshape(len(node), -1), sets

    found = []
    for number, x, y in zip(numbers.to_pylist(), left, right, strict=True):
        node_a, label_a, outside, a, sets_a = block(x)
        node_b, label_b, also_outside, b, sets_b = block(y)
        least = _least(percent, a.shape[1]) * (1 - CHANCE) + CHANCE
        _, joined = np.unique(np.concatenate([label_a, label_b]), return_inverse=True)
        part_a, part_b = joined[: len(label_a)], joined[len(label_a) :]  # views, so a join shows in both
        links = []
        for i in np.flatnonzero(outside):
            equal = b == a[i]
            agree = equal.mean(axis=1)
            near = np.flatnonzero((part_b != part_a[i]) & ~(also_outside & (node_b > node_a[i])) & (agree >= least))
            earlier = equal[near, : number * BAND_ROWS].reshape(len(near), number, BAND_ROWS).all(axis=2).any(axis=1)
            near = near[~earlier]
            near = near[np.argsort(-agree[near], kind="stable")]
            while len(near):
                tried, near = near[:TOGETHER], near[TOGETHER:]
                for n in tried[_similar(sets_a[i], [sets_b[n] for n in tried], percent)]:
                    if part_b[n] != part_a[i]:
                        links.append({"a": int(max(node_a[i], node_b[n])), "b": int(min(node_a[i], node_b[n]))})
                        joined[joined == part_b[n]] = part_a[i]
                near = near[part_b[near] != part_a[i]]
        found.append(links)
    return pa.array(found, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()})))


def _open_links(shared: DataFrame, labels: DataFrame, nodes: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within a band that join different components.

    One of the two documents is outside the band's largest component. Blocks
    hold the full sets, so links are confirmed where they are found.
    """
    members = shared.join(labels, "node", "left").select("band", "number", "node", "weight", F.coalesce("label", "node").alias("label"))
    members = stored(members)
    parts = members.groupBy("band", "label").count()
    main = parts.groupBy("band").agg(F.max(F.struct("count", "label")).alias("main"), F.count("*").alias("parts"))
    main = main.where(F.col("parts") > 1).select("band", F.col("main.label").alias("main"))
    rows = stored(members.join(main, "band"))

    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(text, size).tobytes() for text in raw_bytes(texts)], pa.binary())

    wanted = rows.select("node").distinct().join(nodes, "node")
    texts = documents.join(wanted, same_document(documents, wanted)).select("node", "registers", "text").dropDuplicates(["node"])
    sets = stored(texts.select("node", "registers", F.arrow_udf(shingles, "binary")("text").alias("shingles")))
    outside = F.col("label") != F.col("main")
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("weight") / BLOCK))
    document = F.struct("node", "label", outside.alias("outside"), "registers", "shingles")
    blocks = rows.join(sets, "node").groupBy("band", "number", part.alias("part")).agg(F.collect_list(document).alias("docs"), F.max(outside).alias("open"))
    blocks = stored(blocks)
    met = blocks.where("open").select("band", "number", F.col("docs").alias("left")).join(blocks.select("band", F.col("docs").alias("right")), "band")

    def joining(number: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        return _joining(number, left, right, percent)

    return stored(met.select(F.inline(F.arrow_udf(joining, "array<struct<a: long, b: long>>")("number", "left", "right"))).distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(id, h, n_shingles, component_id, kept) for each row; ``h`` is the hash of its text.

    Documents whose sets have an intersection of at least ``percent`` of their
    union are linked; component_id is the smallest id reachable over links, and
    kept marks the rows that have this id. Null and empty texts have no
    shingles, link with nothing and are kept. Rows repeating both id and text
    are one document and get the same result.
    """
    share = percent / 100
    bands = math.ceil(math.log(MISSED) / math.log(1 - share**BAND_ROWS)) if percent < 100 else 1
    documents = packed(docs, id_col, text_col)
    id_type = documents.schema["id"].dataType.simpleString()
    # Half of the registers make the bands; all of them make the estimates.
    schema = f"id {id_type}, h long, n long, same binary, registers binary"
    make = partial(_sketches, size=size, registers=2 * bands * BAND_ROWS, names=["id", "h", "n", "same", "registers"])
    sketches = stored(documents.select("id", "h", "text").mapInArrow(make, schema).withColumn("row", F.monotonically_increasing_id()))

    classes = stored(sketches.where(F.col("n") > 0).groupBy("same").agg(F.min("row").alias("node"), F.min("id").alias("first_id")))
    # Different sets can only be linked if one more shingle still leaves them similar.
    nodes = sketches.where(F.col("n") * (100 - percent) >= percent).join(classes.select(F.col("node").alias("row")), "row", "left_semi")
    nodes = stored(nodes.select(F.col("row").alias("node"), "id", "h", "n", "registers"))
    width = 2 * BAND_ROWS
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", width * i + 1, width)) for i in range(bands)])
    banded = nodes.select("node", F.posexplode(keys).alias("number", "band"), (F.col("n") + F.octet_length("registers") / 8).alias("size"))
    counts = banded.groupBy("band").agg(F.count("*").alias("members"), F.sum("size").alias("weight")).where(F.col("members") > 1)
    shared = stored(banded.drop("size").join(counts, "band"))
    links = _confirmed(_likely(_first_pairs(shared), nodes, percent), nodes, documents, size, percent)
    labels = _components(links)
    labels = _components(links.union(_open_links(shared, labels, nodes, documents, size, percent)))

    grouped = classes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    grouped = stored(grouped.join(smallest, "label").select("same", "component_id"))
    found = sketches.join(grouped, "same", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return found.select("id", "h", F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near duplicates.

    Of rows that repeat both id and text, one stays.
    """
    dropped = near_duplicate_groups(docs, id_col, text_col, size, percent).where(~F.col("kept"))
    dropped = stored(dropped.select("id", "h"))
    documents = packed(docs, id_col, text_col).select("row", "id", "h")
    kept = documents.join(dropped, same_document(documents, dropped), "left_anti")
    return with_columns(kept.dropDuplicates(["id", "h"]))
