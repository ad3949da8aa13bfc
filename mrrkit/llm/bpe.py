"""Byte-level BPE encoding and decoding of whole texts.

A text is cut at special tokens, then into words by the tokenizer's split
pattern.  The symbols of a word form a doubly linked list; a priority queue
holds the merge rank of each neighbouring pair.  Merging the best pair links
its neighbours anew and queues the new pairs; queued pairs whose symbols have
changed since are stale and skipped.  Decoding concatenates the vocabulary's
strings.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame, SparkSession

from mrrkit.llm.texts import map_texts

#: How byte-level tokenizers split a text into words, before any merge.
WORDS = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts that are all ASCII, which a simpler matcher splits in half the time.
ASCII_WORDS = r""" ?[A-Za-z]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
#: Encoded words that a process remembers; beyond that it forgets them all and starts anew.
REMEMBERED_WORDS = 1_000_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Words(dict):
    """The ids of each word seen, packed as unsigned 32-bit integers."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids


class ByteBPE:
    """A byte-level BPE vocabulary, read from the JSON text of a tokenizer file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("only byte-level BPE without a normalizer or a prefix space is read")
        vocab, letters = model["vocab"], byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # By the left symbol, then by the right one; the last entry is for -1, a symbol that is gone.
        self.ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 2)]
        for rank, (a, b) in enumerate(pairs):
            self.ranks[vocab[a]][vocab[b]] = rank
        self.merged = [vocab[a + b] for a, b in pairs]
        self.byte_ids = {b: vocab[letter] for letter, b in letters.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.strings |= {i: token.encode() for token, i in self.special.items()}
        self.any_words, self.ascii_words = regex.compile(WORDS).findall, re.compile(ASCII_WORDS, re.ASCII).findall
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split if self.special else None
        self.words = _Words(self.encode_word)

    def encode_word(self, word: str) -> bytes:
        ids = [self.byte_ids[b] for b in word.encode()]
        n, ranks = len(ids), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # An entry is rank * n + position: the best rank first, then the leftmost pair.
        queue = [rank * n + i for i in range(n - 1) if (rank := ranks[ids[i]].get(ids[i + 1])) is not None]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), n)
            j = after[i]
            if j == n or ranks[ids[i]].get(ids[j]) != rank:
                continue
            ids[i], ids[j] = self.merged[rank], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks[ids[i]].get(ids[k])) is not None:
                    heappush(queue, rank * n + i)
            h = before[i]
            if h >= 0 and (rank := ranks[ids[h]].get(ids[i])) is not None:
                heappush(queue, rank * n + h)
        return array("I", [i for i in ids if i >= 0]).tobytes()

    def find_words(self, text: str) -> list[str]:
        return self.ascii_words(text) if text.isascii() else self.any_words(text)

    def encode(self, text: str) -> bytes:
        """The text's ids as native unsigned 32-bit integers."""
        if self.cut is None:
            return b"".join(map(self.words.__getitem__, self.find_words(text)))
        packed = []
        for part in self.cut(text):
            if part in self.special:
                packed.append(array("I", [self.special[part]]).tobytes())
            else:
                packed.extend(map(self.words.__getitem__, self.find_words(part)))
        return b"".join(packed)

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 text of packed ids; bytes that are no valid text become U+FFFD."""
        joined = b"".join(map(self.strings.__getitem__, memoryview(ids).cast("I")))
        return joined.decode("utf-8", "replace").encode()


@lru_cache(maxsize=1)
def tokenizer_of(source: str) -> ByteBPE:
    """A process keeps its tokenizer, and so the words it remembers, from task to task."""
    return ByteBPE(source)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Replace a text by ``ids`` (packed little-endian unsigned 32-bit integers), ``n_tokens`` and ``decoded``.

    A null text counts as empty and has no ids.  Strings of special tokens in
    a text become those tokens.  ``tokenizer_file`` is read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        source = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(source)  # a vocabulary file, a few MB

    def make():
        bpe = tokenizer_of(shared.value)

        def work(texts: list[bytes]) -> list[list]:
            ids = [bpe.encode((t or b"").decode()) for t in texts]
            return [ids, [len(i) // 4 for i in ids], [bpe.decode(i).decode() for i in ids]]

        return work

    return map_texts(docs, text, make, "ids binary, n_tokens long, decoded string")


def token_digests(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text, for every document.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, path).selectExpr(
        "doc_id", "n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )
