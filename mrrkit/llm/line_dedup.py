"""Dropping lines that many documents share, such as menus and notices.

Every document's distinct lines are hashed to 128 bits and counted over all
documents.  The hashes seen more than once are dealt into shards.  Each shard
is a minimal perfect hash function over its hashes; a hash's place indexes two
compact arrays, its 64-bit fingerprint and its document count.  Documents send
the hashes of their lines to the shards and probe these arrays: no line text is
ever joined, and a line in every document costs no more than any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.texts import column, map_texts
from mrrkit.sources.sinks import cut_lineage, shared_folder

#: Documents in which a line must be found to be dropped everywhere.
MIN_DOCUMENTS = 10
#: A shard is held by so many tasks, among which documents' probes are dealt, as common lines send very many.
COPIES = 4
#: What is stripped at both ends of a line before lines are compared.
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"


class PerfectHash:
    """A minimal perfect hash function over distinct 64-bit keys.

    Each level has a bit for every slot that exactly one of the remaining keys
    falls on; the other keys go on to the next level.  A key's place is the
    number of bits set before its own.  Keys that were not in the set get a place
    too, or -1, so callers compare fingerprints.
    """

    SLOTS_PER_KEY = 2

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            slots = self._slots(keys, len(self.levels), self.SLOTS_PER_KEY * len(keys) + 1)
            alone = np.bincount(slots, minlength=self.SLOTS_PER_KEY * len(keys) + 1) == 1
            before = placed + np.cumsum(alone, dtype=np.int64) - alone
            self.levels.append((alone, before))
            placed += int(alone.sum())
            keys = keys[~alone[slots]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xFF51AFD7ED558CCD)
        mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (alone, before) in enumerate(self.levels):
            slots = self._slots(keys[left], level, len(alone))
            here = alone[slots]
            found[left[here]] = before[slots[here]]
            left = left[~here]
        return found


class LineCounts:
    """Document counts of one shard's lines, behind a perfect hash and fingerprints."""

    def __init__(self, keys: np.ndarray, prints: np.ndarray, counts: np.ndarray):
        # Lines whose first 64 bits collide share a place, so they are kept apart by themselves.
        _, first = np.unique(keys, return_index=True)
        rest = np.setdiff1d(np.arange(len(keys)), first)
        self.collided = {(int(keys[i]), int(prints[i])): int(counts[i]) for i in rest}
        self.hash = PerfectHash(keys[first])
        places = self.hash.places(keys[first])
        self.prints, self.counts = np.empty(len(first), np.uint64), np.empty(len(first), np.int64)
        self.prints[places], self.counts[places] = prints[first], counts[first]

    def lookup(self, keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """The count of each line, 0 for lines that are not in the shard."""
        if not len(self.prints):
            return np.zeros(len(keys), np.int64)
        places = self.hash.places(keys)
        known = (places >= 0) & (self.prints[places] == prints)
        counts = np.where(known, self.counts[places], 0)
        if self.collided:
            for i in np.flatnonzero(~known):
                counts[i] = self.collided.get((int(keys[i]), int(prints[i])), 0)
        return counts


def hashed_lines(text: bytes | None) -> list[dict]:
    """Each distinct line of a text: 128 bits of its key's hash and where it stands; no blank lines."""
    where: dict[bytes, list[int]] = {}
    for n, line in enumerate((text or b"").split(b"\n")):
        if key := line.strip(BLANKS).lower():
            where.setdefault(key, []).append(n)
    found = []
    for key, numbers in where.items():
        digest = xxhash.xxh3_128_digest(key)
        found.append({"key": int.from_bytes(digest[:8], "big", signed=True),
                      "print": int.from_bytes(digest[8:], "big", signed=True), "numbers": numbers})
    return found


def _frequent(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """Probe each shard's arrays with the lines that follow them in a sorted partition."""
    shard, parts, index = None, [], None
    for batch in batches:
        shards, counts = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        keys, prints = (batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in (2, 3))
        cuts = np.flatnonzero((shards[1:] != shards[:-1]) | ((counts[1:] > 0) != (counts[:-1] > 0))) + 1
        for a, b in zip([0, *cuts], [*cuts, len(shards)], strict=True):
            if a == b:
                continue
            if shards[a] != shard:
                shard, parts, index = shards[a], [], None
            if counts[a] > 0:
                parts.append((keys[a:b], prints[a:b], counts[a:b]))
                continue
            if index is None:
                empty = (np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))
                index, parts = LineCounts(*map(np.concatenate, zip(*(parts or [empty]), strict=True))), []
            often = np.flatnonzero(index.lookup(keys[a:b], prints[a:b]) >= min_documents)
            if len(often):
                rows = batch.slice(a, b - a).take(pa.array(often))
                yield pa.RecordBatch.from_arrays([rows.column(4), rows.column(5)], ["text_key", "numbers"])


def _without_lines(texts: list[bytes | None], dropped: list[list[int] | None]) -> list[list]:
    kept, before, gone = [], [], []
    for text, numbers in zip(texts, dropped, strict=True):
        before.append(text.count(b"\n") + 1 if text else 1)
        gone.append(len(numbers or ()))
        if numbers:
            drop = set(numbers)
            text = b"\n".join(line for n, line in enumerate(text.split(b"\n")) if n not in drop)
        kept.append(text)
    return [kept, before, gone]


def drop_common_lines(
    docs: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove each line that at least ``min_documents`` documents have.

    Lines are compared without surrounding blanks and without regard to the case of
    A-Z; blank lines always stay.  Adds ``n_lines`` (before) and ``n_dropped``.
    Every row counts as a document, repeated rows and ids too.  A null text has one
    empty line and stays null; a text that loses all its lines becomes empty.
    """
    spark = docs.sparkSession
    text_key = F.md5(F.coalesce(column(text).cast("string"), F.lit("")).cast("binary"))

    def make():
        return lambda texts: [[hashed_lines(t) for t in texts]]

    each = map_texts(
        docs.select(text_key.alias("text_key"), column(text)), text, make,
        "line array<struct<key:long,print:long,numbers:array<int>>>",
    ).select("text_key", F.explode("line").alias("line")).select("text_key", "line.*")
    lines = cut_lineage(each, f"{shared_folder(spark)}/mrrkit_cuts/lines-{uuid.uuid4().hex}")

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard = F.pmod("key", F.lit(shards)) * COPIES
    known = (
        lines.groupBy("key", "print").count().where("count > 1")
        .select(F.explode(F.sequence(shard, shard + COPIES - 1)).alias("shard"), "count", "key", "print",
                F.lit(None).cast("string").alias("text_key"), F.lit(None).cast("array<int>").alias("numbers"))
    )
    probes = lines.select((shard + F.pmod(F.xxhash64("text_key"), F.lit(COPIES))).alias("shard"),
                          F.lit(0).cast("long").alias("count"), "key", "print", "text_key", "numbers")
    found = (
        known.unionByName(probes).repartition("shard").sortWithinPartitions("shard", F.desc("count"))
        .mapInArrow(lambda batches: _frequent(batches, min_documents), "text_key string, numbers array<int>")
    )
    # Copies of a text all send the same numbers; one set is kept.
    dropped = found.groupBy("text_key").agg(F.flatten(F.collect_set("numbers")).alias("_dropped"))

    old = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    joined = docs.select(*map(column, old), text_key.alias("_text_key")).join(
        dropped.withColumnRenamed("text_key", "_text_key"), "_text_key", "left"
    ).drop("_text_key")
    fields = f"`{text}` string, n_lines long, n_dropped long"
    return map_texts(joined, text, lambda: _without_lines, fields, beside=("_dropped",)).select(
        *map(column, old), "n_lines", "n_dropped"
    )


def line_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines before and lines dropped, with a digest of what stays, for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = F.coalesce("text", F.lit("")).cast("binary")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"))
