"""Token groups and link counts against a plain reading of the definitions."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from verdant.llm import token_alignment
from verdant.llm.token_alignment import byte_level, sentence_pieces

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"

TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "  two spaces,\ttabs\n\n\nand lines   ",
    "Größe naïve 東京タワー 🙂🙂 é",
    "<|endoftext|> </s> <s> <unk> <0x41>",
    "has ▁ a mark that stands for a space",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa 1234567890123456789",
    "x",
    " ",
    "\x00\x01 control",
    "",
    None,
    "The quick brown fox jumps over the lazy dog.",
    "don't DON'T it's we'll 'quoted'",
    "word " * 5000 + "\n" * 3000 + "z" * 20000,
]


def expected(texts):
    first, second = byte_level(open(A, "rb").read()), sentence_pieces(open(B, "rb").read())
    plain = Tokenizer.from_file(A)
    plain.encode_special_tokens = True
    rows, held = [], Counter()
    for text in texts:
        groups = []
        if text:
            a = plain.encode(" " + text, add_special_tokens=False).ids
            b = second.encode([text])[0]
            whole = (" " + text).encode()
            if b"".join(first.tokens[i] for i in a) == whole == b"".join(second.tokens[i] for i in b):
                a, b, at, bt = a[:], b[:], 0, 0
                while a:
                    group = ([a.pop(0)], [b.pop(0)])
                    at, bt = at + len(first.tokens[group[0][0]]), bt + len(second.tokens[group[1][0]])
                    while at != bt:
                        if at < bt:
                            group[0].append(a.pop(0))
                            at += len(first.tokens[group[0][-1]])
                        else:
                            group[1].append(b.pop(0))
                            bt += len(second.tokens[group[1][-1]])
                    groups.append(group)
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        held.update(links.keys())
        rows.append((groups, links))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    out = []
    for i, (groups, links) in enumerate(rows):
        signs = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
            sum(n for p, n in links.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in links.items()),
            hashlib.sha256(signs.encode()).hexdigest() if groups else "",
        ))
    return out


@pytest.mark.parametrize("broadcast", [1 << 19, 40, 0])
def test_equals_a_plain_reading(spark, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast)
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id bigint, text string, pair int").write.parquet(f"{tmp_path}/documents.parquet")
    got = token_alignment.token_alignment(spark, str(tmp_path), FOLDER)
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == expected(TEXTS)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.token_alignment(spark, str(tmp_path), FOLDER).count() == 0
