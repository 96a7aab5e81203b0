"""Token alignment against the tokenizers' own results; all texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from signalworks.llm import token_alignment
from signalworks.llm.sequence_packing import vocabulary_ranks


def texts():
    pick = random.Random(11)
    words = ["".join(pick.choice("aeinrst") for _ in range(pick.randint(1, 12))) for _ in range(80)] + ["Zürich", "日本語", "naïve", "🙂", "x=1;"]
    rows = [" ".join(pick.choice(words) for _ in range(pick.randint(1, 200))) for _ in range(40)]
    rows += [None, "", " ", "a", "a  b", " lead", "tail ", "\ttab\r\nline", "▁literal", "<s> </s> <|endoftext|>", "nul\0nul", "é", "x" * 5000, rows[0], rows[0]]
    return list(enumerate(rows))


def expected(rows):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found, links = {}, Counter()
    for doc, text in rows:
        whole = " " + (text or "")
        first = plain.encode(whole, add_special_tokens=False)
        ids = pieces.encode(text or "")
        parts = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, map(pieces.id_to_piece, ids))]
        if not text or b"".join(parts) != whole.encode():
            found[doc] = None
            continue
        chars, ends_a, ends_b, at = [len(c.encode()) for c in whole], [], [], 0
        for token in first.tokens:  # one character of a byte-level token stands for one byte
            at += len(token)
            ends_a.append(at)
        at = 0
        for part in parts:
            at += len(part)
            ends_b.append(at)
        assert ends_a[-1] == ends_b[-1] == sum(chars)
        groups, i, j, own = [], 0, 0, []
        for end in sorted(set(ends_a) & set(ends_b)):
            k, l = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, first.ids[i:k])) + "|" + ",".join(map(str, ids[j:l])))
            own.append((first.ids[k - 1], ids[l - 1]))
            i, j = k, l
        links.update(own)
        found[doc] = (len(first.ids), len(ids), own, ";".join(groups))
    best = {}
    for (_, b), count in links.items():
        best[b] = max(best.get(b, 0), count)
    for doc, row in found.items():
        if row is None:
            yield doc, 0, 0, 0, 0, 0, 0, ""
        else:
            n_a, n_b, own, groups = row
            good = sum(links[pair] == best[pair[1]] for pair in own)
            yield doc, n_a, n_b, len(own), len(own), good, sum(links[pair] for pair in own), hashlib.sha256(groups.encode()).hexdigest()


@pytest.mark.parametrize("common", [token_alignment.COMMON_PAIRS, 7])
def test_alignment_matches_plain_python(spark, common):
    """Also where only seven pairs are known to every task, so that most links are counted by a join."""
    documents = spark.createDataFrame([(doc, text, 0, "clash") for doc, text in texts()], "doc_id long, text string, row int, links string")
    rows = token_alignment.align_tokens(spark, documents.repartition(3), vocabulary_ranks(), token_alignment.piece_model(), common)
    assert sorted(map(tuple, rows.collect())) == sorted(expected(texts()))


def test_rows_without_or_with_the_same_id_are_documents_of_their_own(spark):
    rows = [(None, "one two"), (None, "one two"), (5, "three"), (5, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = token_alignment.align_tokens(spark, documents, vocabulary_ranks(), token_alignment.piece_model())
    assert sorted((row.doc_id or 0, row.n_b > 0, row.count_sum) for row in found.collect()) == [(0, True, 4), (0, True, 4), (5, False, 0), (5, True, 1)]
    assert token_alignment.align_tokens(spark, documents.limit(0), vocabulary_ranks(), token_alignment.piece_model()).count() == 0


def test_stretches_find_every_common_end():
    pick = random.Random(1)
    for _ in range(2000):
        last, share = pick.randint(1, 90), pick.random() * 0.3
        a = sorted({last} | {end for end in range(1, last) if pick.random() < 0.8})
        b = sorted({last} | {end for end in a if pick.random() < 0.95} | {end for end in range(1, last) if pick.random() < share})
        in_a, in_b = [], []
        for i, k, j, l, single in token_alignment.stretches(a, b):
            in_a += range(i if single else k - 1, k)
            in_b += range(j if single else l - 1, l)
        assert [a[at] for at in in_a] == [b[at] for at in in_b] == sorted(set(a) & set(b))
