"""Removing passages that stand in earlier documents already, byte by byte.

A passage is ``MATCH_BYTES`` long, wherever it starts.  Equal passages must meet to
be compared, so each is named by the smallest hash among its short substrings;
neighbouring passages mostly share that name and travel together as one segment.

1. *Names.*  Names are counted over all documents; only segments whose name is
   seen more than once go on.
2. *Index.*  Segments of one name meet in a shard.  A shard's segments form a
   run-compressed Burrows-Wheeler transform with samples at the ends of its runs.
   The samples alone give, for every position, the longest match with its
   neighbour in suffix order (see :class:`RunLengthIndex`).  Long matches join
   positions into groups of equal passages, and each learns its first document.
   A line that many documents share gives each of them its own segment of one name.
   Such a common name has no index: its passages are dealt over all shards one by one.
3. *Marks.*  Documents get back which of their passages came earlier elsewhere.

Documents travel in as many groups as there are shuffle partitions
(``spark.sql.shuffle.partitions``), and all that a group sends to a shard is packed
in one row.  Texts and numbers travel compressed, as they make up nearly all that is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.texts import column, slices

MATCH_BYTES = 50
#: Length of the substrings whose hashes name a passage.  In a large corpus shorter ones often repeat by chance,
#: and their segments are sent in vain; longer ones make more segments.
NAME_BYTES = 24
#: Passages in a segment, at most; longer runs of one name make several segments.
SEGMENT_PASSAGES = 31
SEGMENT_BYTES = SEGMENT_PASSAGES + MATCH_BYTES - 1
#: Segments in one index, but for a single name that has more; such an index fits a processor's cache.
INDEX_BYTES = 1 << 16
#: Segments of one name that meet in an index, at most; the passages of a more common name are compared singly.
NAME_SEGMENTS = 1 << 14

_MIX = tuple(map(np.uint64, (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)))


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one integer that sorts like them; zeros after the end."""
    eights = np.concatenate([text, np.zeros(7, np.uint8)]).astype(np.uint64)
    for n in (1, 2, 4):
        eights = eights[:-n] << np.uint64(8 * n) | eights[n:]
    return eights


def passage_names(text: np.ndarray) -> np.ndarray:
    """For each passage of a text, the smallest hash of its substrings of NAME_BYTES."""
    n = len(text) - NAME_BYTES + 1
    eights = _eights(text)
    hashes = eights[:n] * _MIX[0]
    hashes ^= hashes >> np.uint64(29)
    hashes = hashes * _MIX[1] + eights[8 : 8 + n] * _MIX[2]
    hashes ^= hashes >> np.uint64(32)
    hashes = hashes * _MIX[1] + eights[16 : 16 + n] * _MIX[0]
    hashes ^= hashes >> np.uint64(29)
    hashes *= _MIX[2]
    hashes ^= hashes >> np.uint64(32)
    span, have = MATCH_BYTES - NAME_BYTES + 1, 1
    while have < span:
        step = min(have, span - have)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        have += step
    return hashes


def segments(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, start and number of passages of each segment of a text."""
    if len(text) < MATCH_BYTES:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    names = passage_names(text)
    starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    sizes = np.diff(starts, append=len(names))
    if sizes.max() > SEGMENT_PASSAGES:
        parts = -(-sizes // SEGMENT_PASSAGES)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + nth * SEGMENT_PASSAGES
        sizes = np.minimum(np.repeat(sizes, parts) - nth * SEGMENT_PASSAGES, SEGMENT_PASSAGES)
    return names[starts], starts, sizes


def _shard_of(names: np.ndarray, shards: int) -> np.ndarray:
    return ((names * _MIX[2] >> np.uint64(40)) % np.uint64(shards)).astype(np.int64)


class RunLengthIndex:
    """A run-compressed Burrows-Wheeler transform of many segments, sampled at its runs' ends.

    Suffixes end with their segment.  In suffix order, two neighbours with the same
    byte before them have those longer suffixes as neighbours too.  So where the
    transform goes on with the same byte, a position's match is that of the position
    before it, less one byte; only where a run ends is it measured.  The more the
    segments repeat each other, the fewer and longer are the runs.
    """

    def __init__(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """``starts`` and ``ends`` delimit the segments, which fill the text in order."""
        self.size = len(text)
        left = np.repeat(ends, ends - starts) - np.arange(self.size)
        self.order = self._suffix_order(text, left)
        before = np.concatenate([[0], text[:-1]]).astype(np.int16)
        before[starts] = -1
        transform = before[self.order]
        # A segment's start has no byte before it, and is a run of its own.
        ends_here = np.concatenate([[True], (transform[1:] != transform[:-1]) | (transform[1:] < 0)])
        runs = np.flatnonzero(ends_here)
        self.sampled = self.order[runs]
        self.matched = self._common(_eights(text), left, self.sampled, self.order[runs - 1])
        self.matched[0] = 0

    @staticmethod
    def _suffix_order(text: np.ndarray, left: np.ndarray) -> np.ndarray:
        """All positions in the order of what follows them, by doubling sorted lengths from 5 bytes on."""
        n = len(text)
        packed, low = n < 1 << 21, np.uint64(21)
        places = np.arange(n, dtype=np.uint64)
        missing = np.uint64(8) * np.maximum(0, 5 - left).astype(np.uint64)
        first = (_eights(text) >> np.uint64(24)) >> missing << missing
        # Of two suffixes with the same bytes and zeros, the one that ends earlier comes first.
        keys = first << np.uint64(3) | np.minimum(left, 5).astype(np.uint64)
        length, rank = 5, np.empty(n, np.uint64)
        while True:
            if packed:
                # Sorting keys with their places in them is much faster than sorting places by keys.
                keys = np.sort(keys << low | places)
                order = (keys & np.uint64((1 << 21) - 1)).astype(np.int64)
                keys >>= low
            else:
                order = np.argsort(keys, kind="stable")
                keys = keys[order]
            if length >= SEGMENT_BYTES:
                return order
            rank[order] = np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]]), dtype=np.uint64)
            keys = rank << np.uint64(21 if packed else 32)
            keys[:-length] |= (rank[length:] + np.uint64(1)) * (left[:-length] > length)
            length *= 2

    @staticmethod
    def _common(eights: np.ndarray, left: np.ndarray, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many bytes are equal from each pair of positions on, within their segments."""
        most = np.minimum(left[some], left[others])
        found, going = np.zeros(len(some), np.int64), np.arange(len(some))
        while len(going):
            at = found[going]
            differ = eights[some[going] + at] ^ eights[others[going] + at]
            # Leading zero bytes are equal ones; the highest bit is kept from being rounded up.
            highest = np.frexp((differ & ~(differ >> np.uint64(1))).astype(np.float64))[1]
            equal = 8 - (highest + 7) // 8
            found[going] = np.minimum(at + equal, most[going])
            going = going[(equal == 8) & (found[going] < most[going])]
        return found

    def matching_statistics(self) -> np.ndarray:
        """For every position, the length of its match with the one before it in suffix order."""
        length, sampled = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        length[self.sampled], sampled[self.sampled] = self.matched, self.sampled
        sampled = np.maximum.accumulate(sampled)
        return np.maximum(length[sampled] - (np.arange(self.size) - sampled), 0)

    def first_documents(self, documents: np.ndarray) -> np.ndarray:
        """For every position, the smallest document with the passage that starts there."""
        apart = self.matching_statistics()[self.order] < MATCH_BYTES
        apart[0] = True
        groups = np.flatnonzero(apart)
        smallest = np.minimum.reduceat(documents[self.order], groups)
        found = np.empty(self.size, np.int64)
        found[self.order] = np.repeat(smallest, np.diff(groups, append=self.size))
        return found


def _pack(values: np.ndarray | bytes) -> bytes:
    """Compress bytes or integers; of integers the steps between neighbours, bytes of equal weight together."""
    if isinstance(values, np.ndarray):
        steps = np.diff(values, prepend=values.dtype.type(0))
        values = steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(values, "zstd", asbytes=True)


def _unpack(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)


def _numbers(packed: bytes, kind: type) -> np.ndarray:
    """The integers that were packed."""
    planes = np.frombuffer(_unpack(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


_DOCUMENTS = pa.schema([("part", pa.int32()), ("doc_ids", pa.binary()), ("sizes", pa.binary()), ("texts", pa.binary())])


def _pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The (part, doc_id, text) rows of each group, many in one row."""
    for batch in batches:
        for offset, length in slices(batch, batch.column(2)):
            rows = batch.slice(offset, length)
            parts, doc_ids = (rows.column(i).to_numpy() for i in (0, 1))
            texts = [t or b"" for t in rows.column(2).to_pylist()]
            out = {f.name: [] for f in _DOCUMENTS}
            for part, of in _by_shard(parts):
                out["part"].append(part)
                out["doc_ids"].append(_pack(doc_ids[of]))
                out["sizes"].append(_pack(np.array([len(texts[i]) for i in of], np.int64)))
                out["texts"].append(_pack(b"".join([texts[i] for i in of])))
            yield from _packed(out, _DOCUMENTS).to_batches()


def _documents(packed: pa.Table) -> pa.Table:
    """A group's (part, doc_id, text) rows."""
    tables = []
    for doc_ids, sizes, texts in zip(*(packed[c] for c in ("doc_ids", "sizes", "texts")), strict=True):
        ends = np.cumsum(_numbers(sizes.as_py(), np.int64))
        offsets = np.concatenate([np.zeros(1, np.int64), ends])
        text = pa.Array.from_buffers(
            pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(_unpack(texts.as_py()))])
        part = pa.repeat(packed["part"][0], len(ends))
        tables.append(pa.table({"part": part, "doc_id": _numbers(doc_ids.as_py(), np.int64), "text": text}))
    return pa.concat_tables(tables)


def _texts(table: pa.Table) -> Iterator[tuple[int, int, np.ndarray]]:
    """(number, id, bytes) of a group's documents, always in the same order."""
    for number, (doc_id, text) in enumerate(zip(table["doc_id"], table["text"], strict=True)):
        yield number, doc_id.as_py(), np.frombuffer(text.as_buffer() or b"", np.uint8)


def _ordered(table: pa.Table) -> pa.Table:
    return table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]))


def _packed(columns: dict[str, list], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(columns[f.name], f.type) for f in schema], schema)


_NAMES = pa.schema([
    ("shard", pa.int32()), ("part", pa.int32()), ("names", pa.binary()), ("documents", pa.binary()), ("segments", pa.binary()),
])
_REPEATED = pa.schema([("shard", pa.int32()), ("part", pa.int32()), ("names", pa.binary()), ("common", pa.binary())])
_SENT = pa.schema([
    ("shard", pa.int32()), ("part", pa.int32()), ("names", pa.binary()), ("bytes", pa.binary()), ("sizes", pa.binary()),
    ("documents", pa.binary()), ("segment", pa.binary()), ("number", pa.binary()), ("start", pa.binary()),
    ("passages", pa.binary()), ("earliest", pa.binary()), ("distance", pa.binary()),
])
_MARKS = pa.schema([
    ("part", pa.int32()), ("number", pa.binary()), ("start", pa.binary()), ("marks", pa.binary()),
    ("passages", pa.binary()), ("earliest", pa.binary()),
])


def _by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(shards, kind="stable")
    cuts = np.flatnonzero(np.diff(shards[order])) + 1
    for rows in np.split(order, cuts) if len(order) else ():
        yield int(shards[rows[0]]), rows


def _totals(names: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different names, and the sum of each count by name."""
    order = np.argsort(names, kind="stable")
    names = names[order]
    firsts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])[: len(names)])
    return names[firsts], *(np.add.reduceat(c[order], firsts, dtype=np.int64) for c in counts)


def _send_names(table: pa.Table, shards: int) -> pa.Table:
    """The names in a group of documents, with how many documents (two at most) and segments have them."""
    names, counts = zip(*(np.unique(segments(text)[0], return_counts=True) for _, _, text in _texts(table)), strict=True)
    names, counts = np.concatenate(names), np.concatenate(counts)
    found, documents, counts = _totals(names, np.ones(len(names), np.int64), counts)
    out = {f.name: [] for f in _NAMES}
    for shard, rows in _by_shard(_shard_of(found, shards)):
        out["shard"].append(shard)
        out["part"].append(table["part"][0].as_py())
        # 32 bits within a shard; the few that agree by chance only make for more segments to compare.
        short = found[rows].astype(np.uint32)
        rows = rows[np.argsort(short)]
        out["names"].append(_pack(np.sort(short)))
        out["documents"].append(_pack(np.minimum(documents[rows], 2).astype(np.uint8)))
        out["segments"].append(_pack(counts[rows].astype(np.uint32)))
    return _packed(out, _NAMES)


def _repeated_names(table: pa.Table) -> pa.Table:
    """Of the names that groups sent to a shard, those that more than one document has, the common ones apart."""
    names, documents, counts = (
        [_numbers(n.as_py(), t) for n in table[c]]
        for c, t in (("names", np.uint32), ("documents", np.uint8), ("segments", np.uint32))
    )
    found, documents, counts = _totals(*map(np.concatenate, (names, documents, counts)))
    repeated, common = documents > 1, counts > NAME_SEGMENTS
    out = {"shard": table["shard"].to_pylist(), "part": table["part"].to_pylist(), "names": [], "common": []}
    for sent in names:
        at = np.searchsorted(found, sent)
        out["names"].append(_pack(np.unique(sent[repeated[at] & ~common[at]])))
        out["common"].append(_pack(np.unique(sent[repeated[at] & common[at]])))
    return _packed(out, _REPEATED)


def _keys(repeated: pa.Table, names: str) -> np.ndarray:
    """The names in a column of all shards, sorted, each with its shard before it."""
    keys = [
        (np.uint64(shard) << np.uint64(32)) + _numbers(sent.as_py(), np.uint32)
        for shard, sent in zip(repeated["shard"].to_pylist(), repeated[names], strict=True)
    ]
    return np.sort(np.concatenate(keys)) if keys else np.empty(0, np.uint64)


def _places_of(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where keys are among the known ones, which are sorted."""
    return np.flatnonzero(known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys) if len(known) else np.empty(0, np.int64)


def _send_segments(docs: pa.Table, repeated: pa.Table, shards: int) -> pa.Table:
    """A group's segments with repeated names: each text once, with its smallest document, and all its places.

    Of common names, each passage goes by itself, once, with the first document that has it and the
    distance to the last one, mostly zero.
    """
    known, common = _keys(repeated, "names"), _keys(repeated, "common")
    seen: dict[bytes, int] = {}
    earliest: dict[bytes, int] = {}
    latest: dict[bytes, int] = {}
    names, documents, segment, number, start = [], [], [], [], []
    for n, doc_id, text in _texts(_ordered(docs)) if len(known) + len(common) else ():
        found, starts, sizes = segments(text)
        keys = (_shard_of(found, shards).astype(np.uint64) << np.uint64(32)) + found.astype(np.uint32)
        here, single = _places_of(keys, known), _places_of(keys, common)
        whole = text.tobytes()
        for a, n_passages in zip(starts[single].tolist(), sizes[single].tolist(), strict=True):
            for i in range(a, a + n_passages):
                passage = whole[i : i + MATCH_BYTES]
                earliest.setdefault(passage, doc_id)
                latest[passage] = doc_id
        for name, a, b in zip(found[here].tolist(), starts[here].tolist(), (starts + sizes + MATCH_BYTES - 1)[here].tolist(), strict=True):
            i = seen.setdefault(whole[a:b], len(seen))
            if i == len(names):
                names.append(name)
                documents.append(doc_id)
            # Documents come by rising id, so in a later one all of the segment came earlier.
            segment.append(i if documents[i] == doc_id else ~i)
            number.append(n)
            start.append(a)
    out = {f.name: [] for f in _SENT}
    names, documents, texts = np.array(names, np.uint64), np.array(documents, np.int64), list(seen)
    segment, number, start = (np.array(x, np.int32) for x in (segment, number, start))
    of = np.where(segment < 0, ~segment, segment)
    shard_of = _shard_of(names, shards)
    places = dict(_by_shard(shard_of[of]))
    for shard, rows in _by_shard(shard_of):
        at = places[shard]
        local = np.searchsorted(rows, of[at]).astype(np.int32)
        out["shard"].append(shard)
        out["part"].append(docs["part"][0].as_py())
        out["names"].append(_pack(names[rows].astype(np.uint32)))
        out["bytes"].append(_pack(b"".join([texts[i] for i in rows])))
        out["sizes"].append(_pack(np.array([len(texts[i]) for i in rows], np.uint8)))
        out["documents"].append(_pack(documents[rows]))
        out["segment"].append(_pack(np.where(segment[at] < 0, ~local, local)))
        out["number"].append(_pack(number[at]))
        out["start"].append(_pack(start[at]))
        for name in ("passages", "earliest", "distance"):
            out[name].append(None)
    passages = list(earliest)
    first, last = (np.fromiter(d.values(), np.int64, len(d)) for d in (earliest, latest))
    for shard, rows in _by_shard(np.fromiter((zlib.crc32(p) % shards for p in passages), np.int64, len(passages))):
        row = {
            "shard": shard, "part": docs["part"][0].as_py(), "passages": _pack(b"".join([passages[i] for i in rows])),
            "earliest": _pack(first[rows]), "distance": _pack((last - first)[rows]),
        }
        for name, values in out.items():
            values.append(row.get(name))
    return _packed(out, _SENT)


def _index_pieces(names: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Rows in pieces of at most INDEX_BYTES, as far as a name's rows allow, which stay together."""
    order = np.argsort(names, kind="stable")
    ends = np.cumsum(sizes[order])
    last_of_name = np.flatnonzero(np.concatenate([names[order][1:] != names[order][:-1], [True]]))
    name_ends = ends[last_of_name]
    a = done = 0  # rows and names so far
    while a < len(order):
        held = ends[a - 1] if a else 0
        fit = int(np.searchsorted(name_ends, held + INDEX_BYTES, side="right"))
        done = max(done + 1, fit)
        b = int(last_of_name[done - 1]) + 1
        yield order[a:b]
        a = b


def _mark_passages(rows: list[dict], out: dict[str, list]) -> None:
    """Send single passages back to the groups that have them in a later document than the first."""
    passages = [np.frombuffer(_unpack(row["passages"]), f"S{MATCH_BYTES}") for row in rows]
    found, of = np.unique(np.concatenate(passages), return_inverse=True)
    first = np.full(len(found), np.iinfo(np.int64).max)
    np.minimum.at(first, of, np.concatenate([_numbers(row["earliest"], np.int64) for row in rows]))
    firsts = np.split(first[of], np.cumsum([len(p) for p in passages])[:-1])
    for row, sent, first in zip(rows, passages, firsts, strict=True):
        earliest, distance = (_numbers(row[name], np.int64) for name in ("earliest", "distance"))
        later = first < earliest + distance
        out["part"].append(row["part"])
        for name in ("number", "start", "marks"):
            out[name].append(_pack(b""))
        out["passages"].append(_pack(sent[later].tobytes()))
        out["earliest"].append(_pack(first[later]))


def _mark(table: pa.Table) -> pa.Table:
    """Which passages that groups sent to a shard stand in an earlier document."""
    rows = [{name: column.as_py() for name, column in zip(table.column_names, row, strict=True)} for row in zip(*table.columns, strict=True)]
    out = {f.name: [] for f in _MARKS}
    for work, some in (
        (_mark_segments, [row for row in rows if row["passages"] is None]),
        (_mark_passages, [row for row in rows if row["passages"] is not None]),
    ):
        if some:
            work(some, out)
    return _packed(out, _MARKS)


def _mark_segments(rows: list[dict], out: dict[str, list]) -> None:
    """Mark the passages of segments that stand in an earlier document, by an index of the segments."""
    seen: dict[bytes, int] = {}
    names, documents, own, sent = [], [], [], []
    for row in rows:
        sizes = _numbers(row["sizes"], np.uint8)
        ends = np.cumsum(sizes, dtype=np.int64)
        whole = _unpack(row["bytes"])
        ids = np.array([seen.setdefault(whole[a:b], len(seen)) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)])
        own.append(ids)
        sent.append(_numbers(row["documents"], np.int64))
        names.append(_numbers(row["names"], np.uint32))
    ids, documents = np.concatenate(own), np.concatenate(sent)
    smallest = np.full(len(seen), np.iinfo(np.int64).max)
    np.minimum.at(smallest, ids, documents)
    name_of = np.empty(len(seen), np.uint32)
    name_of[ids] = np.concatenate(names)
    texts = list(seen)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.full((len(seen), 32), np.iinfo(np.int64).max)
    for piece in _index_pieces(name_of, sizes):
        ends = np.cumsum(sizes[piece])
        starts = ends - sizes[piece]
        index = RunLengthIndex(np.frombuffer(b"".join([texts[i] for i in piece]), np.uint8), starts, ends)
        found = index.first_documents(np.repeat(smallest[piece], sizes[piece]))
        passages = sizes[piece] - MATCH_BYTES + 1
        nth = np.arange(passages.sum()) - np.repeat(np.cumsum(passages) - passages, passages)
        first[np.repeat(piece, passages), nth] = found[np.repeat(starts, passages) + nth]

    for row, ids, documents in zip(rows, own, sent, strict=True):
        marks = np.packbits(first[ids] < documents[:, None], axis=1, bitorder="little").view(np.uint32)[:, 0]
        whole = (np.uint64(1) << (sizes[ids] - MATCH_BYTES + 1).astype(np.uint64)) - np.uint64(1)
        segment = _numbers(row["segment"], np.int32)
        marked = np.where(segment < 0, whole.astype(np.uint32)[~segment], marks[segment])
        kept = marked > 0
        out["part"].append(row["part"])
        out["number"].append(_pack(_numbers(row["number"], np.int32)[kept]))
        out["start"].append(_pack(_numbers(row["start"], np.int32)[kept]))
        out["marks"].append(_pack(marked[kept]))
        out["passages"].append(_pack(b""))
        out["earliest"].append(_pack(b""))


def _joined(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All integers of a packed column."""
    return np.concatenate([np.empty(0, kind), *(_numbers(p, kind) for p in packed.to_pylist())])


class _SinglePassages:
    """Finds passages that were compared singly, wherever a text has them."""

    def __init__(self, marks: pa.Table):
        passages = b"".join(map(_unpack, marks["passages"].to_pylist()))
        earliest = _joined(marks["earliest"], np.int64).tolist()
        self.first = {passages[i * MATCH_BYTES : (i + 1) * MATCH_BYTES]: doc_id for i, doc_id in enumerate(earliest)}
        self.known = np.zeros(1 << 20, bool)
        if self.first:
            self.known[self._hashes(np.frombuffer(passages, np.uint8))[::MATCH_BYTES]] = True

    @staticmethod
    def _hashes(text: np.ndarray) -> np.ndarray:
        """20 bits for each passage, from its first and last eight bytes."""
        eights, n = _eights(text), len(text) - MATCH_BYTES + 1
        return (eights[:n] * _MIX[0] ^ eights[MATCH_BYTES - 8 :][:n]) * _MIX[1] >> np.uint64(44)

    def repeated(self, doc_id: int, text: np.ndarray) -> list[int]:
        """Where a document has passages that an earlier one has too."""
        if not self.first or len(text) < MATCH_BYTES:
            return []
        whole = text.tobytes()
        likely = np.flatnonzero(self.known[self._hashes(text)]).tolist()
        return [i for i in likely if self.first.get(whole[i : i + MATCH_BYTES], doc_id) < doc_id]


def _cut(docs: pa.Table, marks: pa.Table) -> pa.Table:
    """Cut the marked passages out of a group's documents."""
    docs = _ordered(docs)
    ids, texts = zip(*((doc_id, text) for _, doc_id, text in _texts(docs)), strict=True)
    ends = np.cumsum([len(t) for t in texts])
    whole = np.concatenate(texts)
    begins = np.zeros(len(whole) + 1, np.int32)
    number, start, bits = (_joined(marks[c], t) for c, t in (("number", np.int32), ("start", np.int32), ("marks", np.uint32)))
    places, nth = np.nonzero(np.unpackbits(bits.view(np.uint8), bitorder="little").reshape(-1, 32))
    starts = ends - [len(t) for t in texts]
    begins[1 + starts[number[places]] + start[places] + nth] = 1
    singles = _SinglePassages(marks)
    for a, doc_id, text in zip(starts.tolist(), ids, texts, strict=True):
        begins[[1 + a + i for i in singles.repeated(doc_id, text)]] = 1
    begun = np.cumsum(begins, dtype=np.int32)
    # A byte goes if a marked passage starts there or less than its length before.
    gone = begun[1:] > np.concatenate([np.zeros(MATCH_BYTES, np.int32), begun])[1 : len(whole) + 1]
    kept, removed = [], []
    for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
        edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).tolist()
        kept.append(whole[a:b][~gone[a:b]].tobytes() if edges else whole[a:b].tobytes())
        removed.append([{"start": i, "end": j} for i, j in zip(edges[::2], edges[1::2], strict=True)])
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table({"doc_id": docs["doc_id"], "kept": pa.array(kept, pa.binary()), "removed": pa.array(removed, spans)})


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, kept, removed): each text's bytes without those of passages that an earlier document has.

    A passage is any MATCH_BYTES bytes of a text's UTF-8; documents are ordered by
    id, and all are compared as they came in.  ``removed`` has the (start, end) of each
    run of removed bytes.  ``kept`` may end within a character.  A null text is
    empty.  Rows with equal ids are not earlier than one another, and a row
    without an id neither loses anything nor counts as earlier.
    """
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(column(doc_id).cast("long").alias("doc_id"), column(text).cast("string").cast("binary").alias("text"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int").alias("part")
    rows = texts.where("doc_id IS NOT NULL").select(part, "doc_id", "text").mapInArrow(
        _pack_documents, "part int, doc_ids binary, sizes binary, texts binary").groupBy("part")
    to_shard = "shard int, part int, names binary"
    repeated = (
        rows.applyInArrow(lambda t: _send_names(_documents(t), groups), f"{to_shard}, documents binary, segments binary")
        .groupBy("shard").applyInArrow(_repeated_names, f"{to_shard}, common binary")
    )
    sent = rows.cogroup(repeated.groupBy("part")).applyInArrow(
        lambda docs, repeated: _send_segments(_documents(docs), repeated, groups),
        f"{to_shard}, bytes binary, sizes binary, documents binary, segment binary, number binary, start binary, "
        "passages binary, earliest binary, distance binary",
    )
    marks = sent.groupBy("shard").applyInArrow(
        _mark, "part int, number binary, start binary, marks binary, passages binary, earliest binary"
    )
    spans = "array<struct<start:long,end:long>>"
    cut = rows.cogroup(marks.groupBy("part")).applyInArrow(
        lambda docs, marks: _cut(_documents(docs), marks), f"doc_id long, kept binary, removed {spans}")
    # Rows without an id have nothing to be compared with, and would all be in one group.
    return cut.union(texts.where("doc_id IS NULL").select(
        "doc_id", F.coalesce("text", F.lit(b"")).alias("kept"), F.array().cast(spans).alias("removed")
    ))


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in earlier ones, with a digest of what stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start)
    return remove_repeats(docs).select(
        "doc_id", (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
