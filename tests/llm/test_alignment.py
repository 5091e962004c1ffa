"""Token alignment against a plain one of whole texts; the texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest

from payscope.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not os.path.exists(PATHS[1]), reason="no vocabulary files")
COLUMNS = "doc_id long, text string, n_a string, pairs int"
TEXTS = [
    "Plain words, and unhappily tokenized ones: antidisestablishmentarianism.", "Plain words", "Plain  words ", None,
    "", " ", "\n", " \n\n x", "a\nb c\td  e \r\n f", "naïve café 漢字かな 😀 зима ́x", "½ ﬁ 　 \xa0y", "▁ no",
    "<|endoftext|> </s> <s> <0x41> <unk>", "a" * 3000, "=" * 777 + " " * 99, "don't I'll we've'", "\x00\x1c \x1d z",
    "ab " * 2000, "1234567 89.01 (x+y)*z;\n\n\tif (a) {\r\n\t}\r\n",
]


def whole(texts: dict) -> dict:
    """The same by the definition, without cutting texts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    symbols = alignment.byte_symbols()
    assert decoders.ByteLevel().decode([next(c for c, v in symbols.items() if v == 65)]) == "A"
    links, out, texts_with = {}, {}, Counter()
    for doc, text in texts.items():
        out[doc] = (0,) * 6 + ("",)
        if not text:
            continue
        code, ids_b = a.encode(" " + text, add_special_tokens=False), b.encode(text)
        parts_a = [bytes(symbols[c] for c in t) for t in code.tokens]
        parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                   b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not b"".join(parts_a) == b"".join(parts_b) == b" " + text.encode():
            continue
        ends = [list(accumulate(map(len, p))) for p in (parts_a, parts_b)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups, at = [], [0, 0]
        for cut in cuts:
            own = []
            for side, ids in enumerate((code.ids, ids_b)):
                last = at[side]
                while last < len(ids) and ends[side][last] <= cut:
                    last += 1
                own.append(ids[at[side]:last])
                at[side] = last
            groups.append(own)
        links[doc] = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        texts_with.update(links[doc].keys())
        joined = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out[doc] = (len(code.ids), len(ids_b), len(groups), links[doc].total(), 0, 0,
                    hashlib.sha256(joined.encode()).hexdigest())
    best = Counter()
    for (x, _), n in texts_with.items():
        best[x] = max(best[x], n)
    for doc, own in links.items():
        out[doc] = (*out[doc][:4], sum(n for p, n in own.items() if texts_with[p] == best[p[0]]),
                    sum(n * texts_with[p] for p, n in own.items()), out[doc][6])
    return out


def found(docs) -> dict:
    return {r[0]: tuple(r)[1:] for r in alignment.align_tokens(docs, *PATHS).collect()}


@pytest.mark.parametrize("together", [4_000_000, 300])
def test_matches_whole_texts(spark, monkeypatch, together):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", together)
    rows = [(i, t, "clash", 0) for i, t in enumerate(TEXTS * 2)]
    assert found(spark.createDataFrame(rows, COLUMNS)) == whole({r[0]: r[1] for r in rows})


def test_matches_whole_stored_texts(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("doc_id < 200")
    assert found(docs) == whole({r.doc_id: r.text for r in docs.collect()})


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "one text", "", 0), (1, "one text", "", 0), (None, "one", "", 0)], COLUMNS)
    assert alignment.align_tokens(docs.limit(0), *PATHS).count() == 0
    rows = alignment.align_tokens(docs, *PATHS).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in rows) == [(0, 1, 3), (1, 2, 5), (1, 2, 5)]
