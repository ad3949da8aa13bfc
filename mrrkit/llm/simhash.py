"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints at most ``b`` bits apart differ in at most ``b`` of their eight
bytes, so they share at least ``8 - b`` bytes at the same positions.  An
inverted index lists fingerprints under their positional bytes: a posting names
``8 - b`` positions and the bytes there, so whoever meets in it has reached
that minimum count.  In a posting, pairs are looked up by the few bits that may
still differ, which never needs all pairs of a posting; each pair's shared bytes
are tallied, and its bit distance verified.

Documents with equal fingerprints are one entry of the index, so large groups of
copies cost no more than one document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.texts import column, map_texts
from mrrkit.operators.components import connected_components
from mrrkit.sources.sinks import cut_lineage, shared_folder

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Shingle hashes whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are parted by blanks, with A-Z lower-cased; repeated shingles count
    each time.  A text of fewer words is one shingle; one without words has 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, shingles)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[i : i + CHUNK].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace each text by its ``fingerprint`` (a signed 64-bit integer)."""
    return map_texts(
        docs, text, lambda: lambda texts: [[fingerprint(t, shingle_words) for t in texts]], "fingerprint long"
    )


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _links(batches: Iterator[pa.RecordBatch], free: list[tuple[int, ...]], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Pairs at most ``max_bits`` apart in each posting, every pair in one posting only."""
    flips = []  # for each choice of free positions: every change of up to max_bits bits there
    for positions in free:
        places = [8 * p + b for p in positions for b in range(8)]
        flips.append([sum(1 << x for x in some) for n in range(1, max_bits + 1) for some in combinations(places, n)])
    for batch in batches:
        pairs = []
        for posting, members in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            present = {m % 2**64 for m in members}
            few = len(present) <= len(flips[posting])
            for a in present:
                near = present if few else {a ^ flip for flip in flips[posting]} & present
                for b in near:
                    if a >= b:
                        continue
                    differ = [p for p in range(8) if (a ^ b) >> 8 * p & 255]
                    shared = 8 - len(differ)
                    if shared < 8 - max_bits or (a ^ b).bit_count() > max_bits:
                        continue
                    if next(i for i, f in enumerate(free) if set(differ) <= set(f)) == posting:
                        pairs.append((_signed(a), _signed(b)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"]
        )


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct values of ``fingerprint`` that differ in at most ``max_bits`` (1 to 7) bits."""
    free = list(combinations(range(8), max_bits))  # positions whose bytes a posting leaves open
    masks = [_signed(~sum(255 << 8 * p for p in positions) % 2**64) for positions in free]
    postings = F.explode(F.array(*[
        F.struct(F.lit(i).alias("posting"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
        for i, m in enumerate(masks)
    ]))
    return (
        fingerprints.select("fingerprint").distinct()
        .select("fingerprint", postings.alias("at"))
        .groupBy("at.posting", "at.bytes")
        # Members differ in the open bytes only, which bounds their number.
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1).select("posting", "members")
        .mapInArrow(lambda batches: _links(batches, free, max_bits), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """(doc_id, fingerprint, component_id): each document's group of near copies.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; a group is what links reach, named by its smallest id.  Texts
    without words, null ones too, all have fingerprint 0 and so form a group.
    Repeated ids stay apart rows.  A row without an id is in its group, but
    never names it; a group without any id has a null name.
    """
    spark = docs.sparkSession
    hashed = with_fingerprints(docs.select(column(doc_id).alias("doc_id"), column(text)), text, shingle_words)
    hashed = cut_lineage(hashed, f"{shared_folder(spark)}/mrrkit_cuts/simhash-{uuid.uuid4().hex}")
    firsts = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_fingerprints(firsts, max_bits), "a", "b").withColumnsRenamed(
        {"node": "fingerprint"}
    )
    named = firsts.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = named.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
