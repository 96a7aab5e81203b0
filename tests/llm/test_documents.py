"""Corpus operators against plain Python on small rows; all texts are made up for the tests."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signalworks.llm import byte_pairs, exact_dedup, fuse_filter, repeated_windows, sequence_packing, simhash_groups, substring_dedup, suffix_dedup, toxicity

SCHEMA = "doc_id long, text string, id string, shard int"


def texts():
    """Copies, near copies, shared passages, white space, nulls and long runs."""
    pick = random.Random(5)
    words = ["".join(pick.choice("abcdeéß") for _ in range(pick.randint(1, 9))) for _ in range(300)]
    prose = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passage = prose(70)
    rows = [prose(pick.randint(1, 150)) for _ in range(30)]
    rows += [rows[3], rows[3].replace(" ", "\n", 2), rows[4] + " end", prose(20) + " " + passage + " " + prose(30), passage, "x " + passage]
    rows += [None, "", " ", "\t\n", "one", "one two", "=" * 400, "=" * 400 + "\n", "日本語 " * 40, "a  b\x1c c\xa0d \n"]
    return list(enumerate(rows, 1))


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(doc, text, "clash", 0) for doc, text in texts()] + [(None, "one two three", None, None)], SCHEMA).repartition(3).cache()


def repeated(rows, width):
    first, marks = {}, {}
    for doc, items in rows:
        for at in range(len(items) - width + 1):
            first.setdefault(tuple(items[at : at + width]), doc)
    for doc, items in rows:
        marks[doc] = [False] * len(items)
        for at in range(len(items) - width + 1):
            if first[tuple(items[at : at + width])] < doc:
                marks[doc][at : at + width] = [True] * width
    return marks


def test_repeated_bytes(spark, documents):
    raw = [(doc, (text or "").encode()) for doc, text in texts()]
    marks = repeated(raw, 50)
    found = {row.doc_id: row for row in suffix_dedup.without_repeats(spark, documents).collect()}
    assert len(found) == len(raw) + 1 and sum(row.n_removed for row in found.values()) > 1000
    for doc, text in raw:
        gone = bytes(marks[doc])
        spans = len([part for part in gone.split(b"\0") if part])
        assert (found[doc].n_bytes, found[doc].n_removed, found[doc].n_spans) == (len(text), sum(gone), spans)
        assert bytes(found[doc].kept) == bytes(byte for byte, mark in zip(text, gone) if not mark)


def test_shortened_texts_keep_columns_and_whole_characters(spark, documents):
    rows = suffix_dedup.with_shortened_texts(spark, documents)
    assert rows.columns == documents.columns
    before, after = dict(texts()), {row.doc_id: row.text for row in rows.collect()}
    assert after[37] is None and after[1] == before[1] and len(after[35]) < 60


def test_repeated_words(spark, documents):
    words = [(doc, (text or "").encode().split()) for doc, text in texts()]
    marks = repeated(words, 50)
    found = {row.doc_id: row for row in substring_dedup.without_repeated_words(spark, documents).collect()}
    assert sum(row.n_removed for row in found.values()) > 200
    for doc, items in words:
        assert (found[doc].n_words, found[doc].n_removed) == (len(items), sum(marks[doc]))
        assert bytes(found[doc].kept) == b" ".join(word for word, mark in zip(items, marks[doc]) if not mark)


def test_common_line_between_new_neighbours_is_dealt_to_many_shards(spark, monkeypatch):
    pick = random.Random(8)
    noise = lambda: "".join(pick.choice("abcdefgh ") for _ in range(60))
    line = "All rights to this text remain with the people who wrote it down."
    rows = [(doc, noise() + line + noise()) for doc in range(600)]
    documents = suffix_dedup.keyed(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).cache()
    monkeypatch.setattr(repeated_windows, "SAMPLED", 4)
    windows = repeated_windows.Windows(suffix_dedup.byte_tokens, 50)
    sketch, _ = repeated_windows.repeated_anchors(documents, windows)
    sizes = [
        row.size for row in repeated_windows.dealt_pieces(documents, windows, suffix_dedup.piece_bytes, sketch, 64)
        .where("shard >= 0").groupBy("shard").agg(F.sum(F.length("doc")).alias("size")).collect()
    ]
    assert len(sizes) > 50 and max(sizes) < 0.1 * sum(sizes)
    marks = repeated([(doc, text.encode()) for doc, text in rows], 50)
    found = suffix_dedup.without_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {row.doc_id: row.n_removed for row in found} == {doc: sum(mark) for doc, mark in marks.items()}


def test_rows_without_id_are_documents_of_their_own(spark):
    pick = random.Random(9)
    known, clean, other = (" ".join(f"{pick.randrange(10**6)}" for _ in range(60)) for _ in range(3))
    rows = [(1, known), (2, "two"), (9, "nine"), (None, known), (None, clean), (None, other)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for found in suffix_dedup.without_repeats(spark, documents), substring_dedup.without_repeated_words(spark, documents):
        assert sorted(bytes(row.kept).decode() for row in found.collect() if row.doc_id is None) == sorted(["", clean, other])
    shortened = suffix_dedup.with_shortened_texts(spark, documents).collect()
    assert sorted(row.text for row in shortened if row.doc_id is None) == sorted(["", clean, other])
    groups = exact_dedup.duplicate_groups(spark, documents).where("doc_id is null").collect()
    assert sorted((row.keep_id or 0, row.group_size, row.kept) for row in groups) == [(0, 1, True), (0, 1, True), (1, 2, False)]


def test_bucket_pointers_part_exactly_the_different_strings():
    text = np.frombuffer(random.Random(1).randbytes(40).replace(b"\0", b"a") * 9 + b"b" * 200, np.uint8)
    starts = np.arange(len(text) - 50)
    pointers = suffix_dedup.bucket_pointers(text, starts)
    strings = [text[at : at + 50].tobytes() for at in starts]
    assert len(set(zip(pointers.tolist(), strings))) == len(set(strings)) == len(set(pointers.tolist()))


def test_exact_groups(spark, documents):
    same = {}
    for doc, text in texts():
        same.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(doc)
    same.setdefault("one two three", [None])
    found = exact_dedup.duplicate_groups(spark, documents).collect()
    expected = {(doc, group[0], len(group), doc == group[0]) for group in same.values() for doc in group}
    assert {(row.doc_id, row.keep_id, row.group_size, row.kept) for row in found} == expected


def test_fuse_filter_misses_no_key():
    numbers = np.random.default_rng(2)
    for count in (0, 1, 2, 7, 1000, 30_000):
        keys = numbers.integers(0, 1 << 63, count).astype(np.uint64)
        fuse = fuse_filter.build(keys)
        assert fuse_filter.contains(fuse, keys).all()
        assert fuse_filter.contains(fuse, numbers.integers(0, 1 << 63, 50_000).astype(np.uint64)).mean() < 0.01


def simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[at : at + 3]), 42) for at in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, documents):
    found = {row.doc_id: row for row in simhash_groups.near_groups(spark, documents).collect()}
    prints = {doc: simhash(text) for doc, text in texts()}
    assert all(found[doc].fingerprint % (1 << 64) == value for doc, value in prints.items())
    group = {doc: doc for doc in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {doc: found[doc].component_id for doc in prints} == group


def test_tree_shards_lose_no_close_pair():
    numbers = np.random.default_rng(3)
    points = numbers.integers(0, 1 << 63, 3000).astype(np.uint64)
    near = points[:500] ^ (np.uint64(1) << numbers.integers(0, 60, 500).astype(np.uint64)) ^ np.uint64(5)
    everyone = np.unique(np.concatenate([points, near]))
    tree = simhash_groups.build_tree(numbers.permutation(everyone)[:200], 16)
    shards = list(simhash_groups.deal(tree, everyone, everyone[:0], 3))
    assert len(shards) > 8 and sum(len(own) for _, own, _ in shards) == len(everyone)
    links = [simhash_groups.close_chains(own, guests, 3) for _, own, guests in shards]
    nodes, roots = simhash_groups.local_groups(*(np.concatenate(side) for side in zip(*links)))
    root = dict(zip(nodes.tolist(), roots.tolist()))
    assert all(root[a] == root[b] for a, b in zip(points[:500].tolist(), near.tolist()))


def test_packed_ids_are_the_tokenizers(spark, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = sorted(sequence_packing.pack(spark, documents, sequence_packing.vocabulary_ranks(), length=64).collect(), key=lambda row: (row.sequence_id, row.offset))
    stream = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(stream, 64)
        stream += piece.length
    for doc, text in texts():
        own = sorted((row for row in pieces if row.doc_id == doc), key=lambda row: row.start)
        ids = np.frombuffer(b"".join(bytes(row.ids) for row in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0] and {row.doc_tokens for row in own} == {len(ids)}


def test_byte_pairs_match_the_library_and_decode(spark, documents):
    ranks = sequence_packing.vocabulary_ranks(name="byte_bpe_multi_50k.tiktoken")
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=sequence_packing.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    tokens = byte_pairs.encoded(documents, ranks).cache()
    ids = {row.doc_id: row.ids for row in tokens.collect()}
    back = {row.doc_id: bytes(row.text) for row in byte_pairs.decoded(tokens, ranks).collect()}
    for doc, text in texts():
        assert ids[doc] == library.encode_ordinary(text or "") and back[doc] == (text or "").encode()


def test_toxicity_on_held_out_texts(spark):
    pick, rows, labels = random.Random(4), [], []
    words = ["".join(pick.choice("abcdefgh") for _ in range(3)) for _ in range(200)]
    for doc in range(600):
        toxic = doc % 5 == 0
        rows.append((doc, " ".join([pick.choice(words) for _ in range(pick.randint(5, 60))] + ["blockhead", "dunce"][: pick.randint(1, 2)] * toxic)))
        labels.append((doc, int(toxic)) if doc % 3 else (doc, None))
    documents = spark.createDataFrame(rows + [(600, None), (None, "dunce")], "doc_id long, text string")
    model = toxicity.train(spark, documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {row[0]: row[1] for row in documents.select("doc_id", toxicity.toxicity_of(model, documents.text)).collect()}
    right = [(scores[doc] >= 0.5) == (doc % 5 == 0) for doc in range(600)]
    assert np.mean(right) > 0.97 and scores[600] < 0.5
    untrained = toxicity.train(spark, documents.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert untrained.score("dunce") < 0.5


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert exact_dedup.duplicate_groups(spark, none).count() == simhash_groups.near_groups(spark, none).count() == 0
    assert suffix_dedup.without_repeats(spark, none).count() == substring_dedup.without_repeated_words(spark, none).count() == 0
    assert sequence_packing.pack(spark, none, sequence_packing.vocabulary_ranks()).count() == 0


def test_digest_columns(spark, sf001):
    row = suffix_dedup.documents_without_repeated_bytes(spark, sf001).where("doc_id = 0").first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id = 0").first().text.encode()
    assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(text), 0, hashlib.sha256(text).hexdigest())
