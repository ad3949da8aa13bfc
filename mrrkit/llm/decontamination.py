"""Finding passages of benchmark items in documents.

The words of every benchmark item (questions and answers alike) are cut into
windows.  One Aho-Corasick automaton holds all windows and scans each
document's normalised text once, whatever the number of items.  Matches are
mapped back to word numbers and to byte offsets in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.texts import column, map_texts
from mrrkit.llm.words import word_spans, words_of

#: Consecutive words of an item that count as a copied passage.
WINDOW_WORDS = 10
#: Benchmark text in one automaton (which takes some 500 times as much memory);
#: a larger benchmark is searched for in several passes, each with its own automaton.
AUTOMATON_BYTES = 512 << 10

PASSAGES = "array<struct<item_id:long,first_word:long,last_word:long,start:long,end:long>>"


def item_blocks(benchmark: DataFrame, item_id: str, text: str, limit: int) -> Iterator[list[tuple[int, bytes]]]:
    """The items in blocks of about ``limit`` bytes of text; at least one block, maybe empty."""
    block, held = [], 0
    rows = benchmark.select(column(item_id).cast("long"), column(text).cast("string").cast("binary"))
    for key, words in rows.toLocalIterator():
        block.append((key, bytes(words or b"")))
        held += len(block[-1][1])
        if held >= limit:
            yield block
            block, held = [], 0
    if block or not held:
        yield block


def automaton_of(items: list[tuple[int, bytes]], window: int) -> ahocorasick.Automaton | None:
    """An automaton of all windows; a window's value is its length in words and its items."""
    owners = defaultdict(set)
    for key, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners[b" ".join(words[i : i + window])].add(key)
    if not owners:
        return None
    found = ahocorasick.Automaton()
    for words, keys in owners.items():
        found.add_word(f" {words.decode('latin-1')} ", (words.count(b" ") + 1, tuple(keys)))
    found.make_automaton()
    return found


def passages_in(text: bytes, words: list[bytes], automaton: ahocorasick.Automaton) -> list[dict]:
    """Maximal runs of words that an item's windows cover, for each item."""
    plain = f" {b' '.join(words).decode('latin-1')} "
    found = list(automaton.iter(plain))
    if not found:
        return []
    blanks = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 0x20)
    starts, ends = word_spans(text)
    runs: dict[int | None, list[list[int]]] = defaultdict(list)
    # In order of their first word, as windows of different lengths end in another order.
    lasts = np.searchsorted(blanks, [end for end, _ in found]) - 1
    for first, last, keys in sorted(
        ((int(last) - n + 1, int(last), keys) for last, (_, (n, keys)) in zip(lasts, found, strict=True)),
        key=lambda x: x[:2],
    ):
        for key in keys:
            if runs[key] and first <= runs[key][-1][1] + 1:
                runs[key][-1][1] = max(last, runs[key][-1][1])
            else:
                runs[key].append([first, last])
    return [
        {"item_id": key, "first_word": a, "last_word": b, "start": int(starts[a]), "end": int(ends[b])}
        for key, spans in runs.items()
        for a, b in spans
    ]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``n_words`` and ``passages``: the runs of words that items' windows cover.

    A window is ``window`` consecutive words of an item; an item of fewer words is
    one window.  Null and empty texts have no words, and items without words
    match nowhere.  Repeated items count once; an item without an id matches
    under a null id.  A passage has byte offsets into the original text.
    """
    context = docs.sparkSession.sparkContext
    found, parts = docs, []
    for items in item_blocks(benchmark, item_id, item_text, automaton_bytes):
        shared = context.broadcast(items)  # one block, whose size is bounded

        def make(shared=shared):
            automaton = automaton_of(shared.value, window)

            def work(texts: list[bytes]) -> list[list]:
                words = [words_of(t) for t in texts]
                hits = [passages_in(t, w, automaton) if w and automaton else [] for t, w in zip(texts, words, strict=True)]
                return [[len(w) for w in words], hits]

            return work

        parts.append(f"_passages_{len(parts)}")
        found = map_texts(found, text, make, f"n_words long, {parts[-1]} {PASSAGES}", keep_text=True)
    return found.withColumn("passages", F.concat(*parts)).drop(*parts)


def covered_words(passages: str = "passages"):
    """How many words lie in any of the passages, each counted once."""
    spans = F.array_sort(F.transform(passages, lambda p: F.struct(p.first_word, p.last_word)))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("last"))

    def add(seen, p):
        fresh = F.greatest(p.last_word - F.greatest(seen.last + 1, p.first_word) + 1, F.lit(0).cast("long"))
        return F.struct((seen.n + fresh).alias("n"), F.greatest(seen.last, p.last_word).alias("last"))

    return F.aggregate(spans, start, add, lambda seen: seen.n)


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is copied from benchmark items, and from which."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    items = F.array_distinct(F.filter(F.transform("passages", lambda p: p.item_id), lambda i: i.isNotNull()))
    listed = F.array_join(F.array_sort(F.transform(items, lambda i: i.cast("string"))), ",")
    hit = covered_words()
    return find_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(listed.cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
