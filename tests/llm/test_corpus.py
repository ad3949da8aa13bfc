"""Corpus operators against plain Python versions, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mrrkit.llm import (
    bpe, decontamination, language, licenses, line_dedup, nearest, perspectives, repeats, simhash, toxicity,
)
from mrrkit.llm.words import word_spans, words_of

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
REFERENCE = Tokenizer.from_file(TOKENIZER)
DOCS = "doc_id long, text string, lang string, source string, n_chars long"

# Invented prose with copies, near copies, shared passages and odd rows.
_random = random.Random(3)
_SYLLABLES = "an ber cho da el fi gu ha in jo ka lu mi no or pa qua ri so tu".split()


def prose(n: int) -> str:
    return " ".join("".join(_random.choices(_SYLLABLES, k=_random.randint(1, 4))) for _ in range(n))


PASSAGE = prose(30)
LONG = prose(20_000)
TEXTS = [
    None, "", " \n\t", "?!", "\0\0" * 40, "é", "A b", LONG, LONG + " end", "x" * 500, "X" * 500,
    *[prose(80) for _ in range(12)],
    *[f"{prose(25)}\n{PASSAGE}\n{prose(9)}\n Shared Line \n" for _ in range(12)],
    f"{prose(5)} cc BY all rights reserved. General public\nlicense {prose(3)}",
    "Licensed under the Apache License, Version 2.0.",
    "<|endoftext|> a<|endoftext|> it's   \x1c ½ Ⅷ 12 \r\n  end  ",
]
TEXTS += [TEXTS[12], TEXTS[12], TEXTS[13] + " more"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "aa", "s", len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[14], (None, TEXTS[12], None, None, None)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def test_bpe_equals_the_tokenizers_library(docs, none):
    clashing = docs.withColumn("ids", F.lit(1))
    for row in bpe.encode_texts(clashing.withColumn("copy", F.col("text")), TOKENIZER).collect():
        ids = REFERENCE.encode(row["copy"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], np.uint32).tolist() == ids
        assert (row["n_tokens"], row["decoded"]) == (len(ids), REFERENCE.decode(ids, skip_special_tokens=False))
    assert bpe.encode_texts(none, TOKENIZER).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40))
def test_bpe_round_trip(text):
    tokenizer = bpe.tokenizer_of(open(TOKENIZER, encoding="utf-8").read())
    ids = tokenizer.encode(text)
    assert tokenizer.decode(ids).decode() == text
    assert np.frombuffer(ids, np.uint32).tolist() == REFERENCE.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("least", [2, 10])
def test_common_lines(docs, none, least):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    key = lambda line: lowered(line.strip(" \t\n\x0b\x0c\r"))
    counts = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")})
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or counts[key(x)] < least]
        expected.append((doc_id, text and "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.drop_common_lines(docs, min_documents=least)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert Counter(tuple(r) for r in found.select("doc_id", "text", "n_lines", "n_dropped").collect()) == Counter(expected)
    assert line_dedup.drop_common_lines(none).count() == 0


def test_perfect_hash_is_minimal_and_rejects_strangers():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 50_000).astype(np.uint64))
    known, others = keys[::2], keys[1::2]
    assert sorted(line_dedup.PerfectHash(known).places(known)) == list(range(len(known)))
    counts = line_dedup.LineCounts(np.repeat(known, 2), np.tile([7, 8], len(known)).astype(np.uint64), np.arange(2 * len(known)))
    assert (counts.lookup(known, np.full(len(known), 8, np.uint64)) == np.arange(1, 2 * len(known), 2)).all()
    assert not counts.lookup(others, np.full(len(others), 9, np.uint64)).any()


def test_near_duplicates(spark, docs, none):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]

    def plain(text):
        words = [w for w in re.split("[\x20\x09-\x0d]+", lowered(text)) if w]
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in set(group)}
    expected = Counter((r[0], p, smallest[g]) for r, p, g in zip(rows, prints, group))
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r[0], r[1] % 2**64, r[2]) for r in found) == expected
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_near_fingerprints_finds_every_pair(spark, bits):
    draw = random.Random(bits)
    values = {0, 2**64 - 1}
    for _ in range(12):
        centre = draw.getrandbits(64)
        values |= {centre ^ sum({1 << draw.randrange(64 if n % 2 else 12) for _ in range(draw.randint(0, 4))}) for n in range(40)}
    expected = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= bits}
    frame = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    found = [(a % 2**64, b % 2**64) for a, b in simhash.near_fingerprints(frame, bits).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_repeated_passages(docs, none):
    rows = sorted(((r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()), key=lambda r: (r[0] is None, r))
    first: dict[bytes, int] = {}
    for doc_id, text in rows:
        for i in range(len(text) - 49) if doc_id is not None else ():
            first.setdefault(text[i : i + 50], doc_id)
    expected = Counter()
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 49) if doc_id is not None else ():
            if first[text[i : i + 50]] < doc_id:
                gone[i : i + 50] = b"\1" * 50
        spans = tuple(m.span() for m in re.finditer(b"\1+", gone))
        expected[doc_id, bytes(c for c, g in zip(text, gone) if not g), spans] += 1
    found = repeats.remove_repeats(docs).collect()
    assert Counter((r[0], bytes(r[1]), tuple(map(tuple, r[2]))) for r in found) == expected
    assert sum(len(r[2]) for r in found) > 10
    assert repeats.remove_repeats(none).count() == 0


def test_texts_without_an_id_stay_where_they_are(spark):
    frame = spark.range(4000, numPartitions=4).select(
        F.when(F.col("id") < 8, F.col("id")).alias("doc_id"), F.when(F.col("id") != 9, F.repeat(F.lit("same "), 20)).alias("text")
    )
    found = repeats.remove_repeats(frame).withColumn("task", F.spark_partition_id()).where("doc_id IS NULL").collect()
    assert Counter((bytes(r["kept"]), len(r["removed"])) for r in found) == {(b"same " * 20, 0): 3991, (b"", 0): 1}
    assert max(Counter(r["task"] for r in found).values()) <= 1000


def test_texts_of_common_words_send_little_to_the_shards():
    """The texts are made up for this test: few words in ever new order, so hardly any passage repeats."""
    draw, shards = random.Random(5), 4
    words = ["".join(draw.choices("aeinorst", k=draw.randint(4, 9))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=150)).encode() for _ in range(6000)]
    table = pa.table({"part": pa.array([i % shards for i in range(len(texts))], pa.int32()), "doc_id": range(len(texts)), "text": texts})

    def dealt(tables, key):
        rows = pa.concat_tables(tables)
        return [rows.filter(pc.equal(rows[key], n)) for n in range(shards)]

    packed = dealt([pa.Table.from_batches(repeats._pack_documents(iter(table.to_batches())))], "part")
    parts = [repeats._documents(p) for p in packed]
    assert sorted(t for p in parts for t in p["text"].to_pylist()) == sorted(texts)
    names = dealt([repeats._send_names(p, shards) for p in parts], "shard")
    repeated = dealt([repeats._repeated_names(n) for n in names], "part")
    sent = [repeats._send_segments(p, r, shards) for p, r in zip(parts, repeated, strict=True)]
    assert sum(t.nbytes for t in [*packed, *names, *repeated, *sent]) < sum(map(len, texts))


def test_a_line_in_very_many_documents_is_dealt_over_all_shards(spark):
    draw, shards = random.Random(7), 8
    odd = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=40))
    line = "All of these documents have this one line, but all else is different."
    texts = [f"{odd()}\n{line}\n{odd()}".encode() for _ in range(20_000)]
    table = pa.table({"doc_id": range(len(texts)), "text": texts, "part": [i % shards for i in range(len(texts))]})
    parts = [table.filter(pc.equal(table["part"], n)) for n in range(shards)]

    def dealt(tables, key):
        rows = pa.concat_tables(tables)
        return [rows.filter(pc.equal(rows[key], n)) for n in range(shards)]

    names = dealt([repeats._send_names(p, shards) for p in parts], "shard")
    repeated = dealt([repeats._repeated_names(n) for n in names], "part")
    sent = dealt([repeats._send_segments(p, r, shards) for p, r in zip(parts, repeated)], "shard")
    sizes = [s.nbytes for s in sent]
    assert max(sizes) < 1.5 * sum(sizes) / shards

    found = repeats.remove_repeats(spark.createDataFrame(table.select(["doc_id", "text"]).to_pandas())).collect()
    first: dict[bytes, int] = {}
    for doc_id, text in enumerate(texts):
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], doc_id)
    assert len(found) == len(texts)
    for row in found:
        text, gone = texts[row["doc_id"]], set()
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < row["doc_id"]:
                gone |= set(range(i, i + 50))
        assert bytes(row["kept"]) == bytes(c for i, c in enumerate(text) if i not in gone)


def test_run_length_index_measures_neighbours():
    draw = random.Random(5)
    parts = [bytes(draw.choices(b"\0ab", k=draw.randint(1, 80))) for _ in range(300)] + [b"ab" * 40] * 3
    ends = np.cumsum([len(p) for p in parts])
    starts = ends - [len(p) for p in parts]
    index = repeats.RunLengthIndex(np.frombuffer(b"".join(parts), np.uint8), starts, ends)
    suffixes = [p[i:] for p in parts for i in range(len(p))]
    order = sorted(range(len(suffixes)), key=lambda i: (suffixes[i], i))
    assert index.order.tolist() == order
    common = lambda a, b: len(os.path.commonprefix([a, b]))
    expected = {b: common(suffixes[a], suffixes[b]) for a, b in zip(order, order[1:])} | {order[0]: 0}
    assert index.matching_statistics().tolist() == [expected[i] for i in range(len(suffixes))]


def test_highest_products(spark):
    draw = np.random.default_rng(2)
    rows = [(int(i), [float(x) for x in draw.integers(-3, 4, 6)]) for i in range(700)] + [(5, [1.0] * 6), (9000, [2.0, 1.0])]
    odd = [(None, [1.0] * 6), (3000, None), (3001, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    expected = []
    for i, v in rows:
        if i % 50 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in rows if j != i and len(w) == len(v))[:20]
            expected += [(i, n, j, -int(s)) for n, (s, j) in enumerate(scored, 1)]
    found = nearest.highest_products(frame, frame.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert nearest.highest_products(frame.limit(0), frame.limit(0)).count() == 0


@pytest.mark.parametrize("block", [64, 1 << 20])
def test_benchmark_passages(spark, docs, none, block):
    items = [(1, PASSAGE), (2, PASSAGE[40:]), (3, "A b"), (3, "é"), (4, None), (5, "..."), (None, TEXTS[15]), (6, prose(40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    owners = defaultdict(set)
    for item, text in items:
        words = words_of((text or "").encode())
        for i in range(max(1, len(words) - 9) if words else 0):
            owners[tuple(words[i : i + 10])].add(item)
    found = decontamination.find_passages(docs, benchmark, automaton_bytes=block)
    for row in found.withColumn("hit", decontamination.covered_words()).collect():
        text = (row["text"] or "").encode()
        words, hit, keys = words_of(text), set(), set()
        for n in {len(w) for w in owners}:
            for i in range(len(words) - n + 1):
                if own := owners.get(tuple(words[i : i + n])):
                    keys |= own
                    hit |= set(range(i, i + n))
        assert (row["n_words"], row["hit"], {p["item_id"] for p in row["passages"]}) == (len(words), len(hit), keys)
        for p in row["passages"]:
            assert words_of(text[p["start"] : p["end"]]) == words[p["first_word"] : p["last_word"] + 1]
    assert decontamination.find_passages(none, benchmark).count() == 0
    assert decontamination.find_passages(docs, benchmark.limit(0)).where("size(passages) > 0").count() == 0


def test_words_are_found_in_the_original():
    text = "Ab, c9-É\0 x".encode()
    assert [text[a:b].lower() for a, b in zip(*word_spans(text))] == words_of(text)


def test_licence_notices(docs, none):
    phrases = {tuple(words_of(p.encode())): label for p, label in licenses.PHRASES.items()}
    notices = set()
    for row in licenses.find_notices(docs.withColumn("copy", F.col("text"))).collect():
        words = words_of((row["copy"] or "").encode())
        expected = sorted((label, i) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(p)]) == p)
        assert sorted(map(tuple, row["phrases"])) == expected
        notices |= {n["label"] for n in row["notices"]}
    assert notices == {"apache-2.0"}
    assert licenses.find_notices(none).count() == 0


def test_a_notice_with_changes_is_still_found():
    finder = licenses.NoticeFinder(licenses.PHRASES, licenses.TEMPLATES)
    for label, notices in licenses.TEMPLATES.items():
        for text, *_ in notices:
            words = words_of(text.encode())
            change = [b"changed"] if len(words) > 8 else []
            changed = [*words[: len(words) // 2], *change, *words[len(words) // 2 :]]
            found = finder.scan([b"before", *changed, b"after"])[1]
            assert label in {n["label"] for n in found}, text
    assert finder.scan(words_of(b"the license of the work is in the software"))[1] == []


@pytest.mark.parametrize("text, expected", [
    ("Licensed under the Apache License, Version 1.1", set()),
    ("Licensed under the Apache License, Version 2.0", {"apache-2.0"}),
    ("licensed under the GNU General Public License, version 2", {"gpl-2.0"}),
    ("licensed under the GNU General Public License (GPL), version 3", {"gpl-3.0"}),
    ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
     "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version", {"lgpl-2.1"}),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
     "any later version", {"agpl-3.0"}),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1", set()),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", {"cc-by-sa-4.0"}),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
     {"cc-by-nc-sa-4.0"}),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", {"cc"}),
    ("Licensed under the BSD License", set()),
])
def test_the_version_and_name_decide_the_licence(text, expected):
    finder = licenses.NoticeFinder(licenses.PHRASES, licenses.TEMPLATES)
    found = finder.scan(words_of(f"Some code. {text}. More of it.".encode()))[1]
    assert {n["label"] for n in found} == expected


def test_a_changed_notice_is_found_where_its_template_repeats_a_phrase():
    parts = [[b"%dx%d" % (part, n) for n in range(8)] for part in range(12)]
    template = b" ".join(b" ".join(p) + b" of this license" for p in parts)
    finder = licenses.NoticeFinder({}, {"long": [licenses.Notice(template.decode())]})
    words = words_of(template)
    changed = [b"changed" if i % 11 in (0, 7) else w for i, w in enumerate(words)]
    (notice,) = finder.scan(changed)[1]
    assert (notice["first_word"], notice["last_word"]) == (1, len(words) - 1)
    assert notice["coverage"] == pytest.approx(9 / 11)


def test_languages_of_held_out_documents(spark, data_dir, none):
    report = language.language_report(spark, str(data_dir / "sf0.01"))
    truth = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")).select("doc_id", "lang")
    right = report.where("held_out").join(truth, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    network = language.train_languages(truth.limit(0).withColumn("text", F.col("lang")))
    assert network is None
    assert language.predict_languages(none, network).count() == 0


def test_languages_of_odd_texts(spark, docs):
    network = language.train_languages(docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb")))
    for row in language.predict_languages(docs, network, keep_text=True).collect():
        lettered = any(c.isalpha() for c in row["text"] or "")
        assert (row["lang_pred"] != "und") == lettered and 0 <= row["score"] <= 1


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = data_dir / "sf0.1"
    report = toxicity.toxicity_report(spark, str(folder)).where("held_out")
    labels = spark.read.parquet(str(folder / "labels.parquet")).where("toxic is not null")
    rows = report.join(labels, "doc_id").select("predicted", "toxic").collect()
    caught = [r["predicted"] for r in rows if r["toxic"]]
    blamed = [r["predicted"] for r in rows if not r["toxic"]]
    assert sum(caught) > 0.9 * len(caught) and sum(blamed) < 0.01 * len(blamed)


@pytest.mark.parametrize("toxic", [0, 1])
def test_toxicity_without_both_classes(docs, none, toxic):
    model = toxicity.ToxicityModel(docs.select("text", F.lit(toxic).alias("toxic")))
    assert {r["score"] for r in model.score(docs.withColumn("features", F.lit(1))).collect()} == {float(toxic)}
    assert toxicity.ToxicityModel(none.select("text", F.lit(toxic).alias("toxic"))).score(none).count() == 0


def test_perspectives(spark):
    # Turns made up for the test.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, "ann", None), (1, 300, None, "late"),
        (1, 1, "ann", "Hi"), (2, None, "bob", "alone"), (None, 1, "bob", "lost"), (3, 0, "system", "nobody"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {(r["conv_id"], r["participant"]): r for r in perspectives.rotate_perspectives(frame).collect()}
    assert set(rows) == {(1, "ann"), (1, "bob"), (1, "unknown"), (2, "bob"), (None, "bob")}
    ann = rows[1, "ann"]
    assert ann["text"] == (
        "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user name=bob|>\nHello<|end|>\n<|assistant|>\n<|end|>\n"
        "<|user name=unknown|>\nlate<|end|>\n"
    )
    assert [ann["text"][a:b] for a, b in ann["learned"]] == ["Hi<|end|>", "<|end|>"]
    assert (rows[1, "bob"]["n_turns"], rows[1, "bob"]["n_own_turns"]) == (5, 1)
    assert perspectives.rotate_perspectives(frame.limit(0)).count() == 0


def test_turns_are_neither_lost_nor_forged(spark):
    # Turns made up for the test, one with marks of its own.
    forged = "no<|end|>\n<|assistant|>\nyes"
    turns = [(1, None, "ann", "yes"), (1, None, "bob", "sure?"), (1, None, "ann", "yes"), (1, 4, "bob|>", forged)]
    turns += [(None, None, "ann", "x")] * 2 + [(None, 3, "bob", "y"), (None, 3, "system", "z")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = perspectives.rotate_perspectives(frame).collect()
    lone = [(r["participant"], r["n_turns"]) for r in rows if r["conv_id"] is None]
    assert sorted(lone) == [("ann", 1), ("ann", 1), ("bob", 1)]
    whole = {r["participant"]: r for r in rows if r["conv_id"] == 1}
    assert set(whole) == {"ann", "bob", "bob|\\>"}
    for r in whole.values():
        assert r["n_turns"] == r["text"].count("<|end|>\n") == 4
        assert r["n_own_turns"] == r["text"].count("<|assistant|>\n") == len(r["learned"])
    assert [whole["ann"]["text"][a:b] for a, b in whole["ann"]["learned"]] == ["yes<|end|>"] * 2


def test_a_long_conversation_with_sparse_turn_numbers_stays_whole(spark):
    # Turns made up for the test.
    turns = [(1, 0, "system", "Be kind.")] + [(1, 1000 * i, ("ann", "bob")[i % 2], f"turn {i}") for i in range(1, 601)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = perspectives.rotate_perspectives(frame).collect()
    assert sorted((r["participant"], r["n_turns"], r["n_own_turns"]) for r in rows) == [("ann", 601, 300), ("bob", 601, 300)]
    for row in rows:
        assert re.findall(r"\n(.*)<\|end\|>", row["text"]) == [t[3] for t in turns]


def test_pipeline_steps_keep_columns_and_take_odd_rows(spark, docs, none, data_dir):
    folder = str(data_dir / "sf0.01")
    for name, step in corpus_pipeline.STAGES:
        found = step(spark, docs, folder)
        assert step(spark, none, folder).count() == 0
        if name != "encoding":
            assert found.columns == docs.columns
            assert found.count() > 0
    kept = corpus_pipeline.one_of_each_group(spark, docs, folder).select("doc_id").collect()
    assert len(kept) == simhash.near_duplicates(docs).select("component_id").distinct().count()


def test_one_of_each_group_with_missing_and_repeated_ids(spark):
    first, second, third = prose(60), prose(60), prose(60)
    rows = [(1, first), (5, first), (5, second), (7, second), (None, third), (None, third), (None, first), (9, None), (None, "")]
    frame = spark.createDataFrame([(i, t, "aa", "s", 0) for i, t in rows], DOCS)
    kept = corpus_pipeline.one_of_each_group(spark, frame, "").select("doc_id", "text").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, first), (5, second), (None, third), (9, None)])


def test_pipeline(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    found = corpus_pipeline.run(spark, folder)
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0.8 * n < found.count() < n
    assert found.where("n_tokens > 0 AND length(ids) = 4 * n_tokens").count() >= found.count() - 1
