"""The corpus jobs on small tables made up for the tests, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest

from payscope.llm import (
    common, contamination, graph, identifiers, lengths, licenses, packing, quality, repeats, similarity, tokens,
    toxicity, warc)
from payscope.llm.common import shared_folder

COLUMNS = "doc_id long, text string, lang string, source string, n_words string, code int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no vocabulary file")


def made_up_texts() -> list[str | None]:
    """Texts with copies, near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 220))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=30))
    for i in range(0, 30, 2):
        texts[i] += "\n" + passage
    base = rng.choices(words, k=150)
    for i in range(25):  # a chain of near copies, not all of them linked directly
        base[rng.randrange(150)] = f"w{i}"
        texts.append(" ".join(base))
    return [*texts, texts[3], texts[3].upper(), None, "", " \n\t ", "one", "one", "a" * 3000, "a" * 3000 + "b",
            "é" * 60, "x é" * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, (None, "en")[i % 2], (None, "web")[i % 3 > 0], "clash", i)
            for i, t in enumerate(made_up_texts())]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.mark.parametrize(("frequent", "paired", "tree_docs"), [(500_000, 1000, 1500), (5, 2, 6)])
def test_near_copies_match_all_pairs(docs, none, monkeypatch, frequent, paired, tree_docs):
    for name, value in (("FREQUENT", frequent), ("PAIRED", paired), ("TREE_DOCS", tree_docs)):
        monkeypatch.setattr(similarity, name, value)
    sets = {}
    for doc, text in texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.link_documents(docs).collect()}
    assert found == {doc: (len(s), component[doc]) for doc, s in sets.items()}
    assert similarity.link_documents(none).count() == 0


def test_near_copies_build_no_table_in_the_driver(docs, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return common.stored(df, name)

    for module in (similarity, graph):
        monkeypatch.setattr(module, "stored", noted)
    plans.append(similarity.link_documents(docs)._jdf.queryExecution().executedPlan().toString())
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_count_tree_keeps_every_link():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2 ** 63, 120, np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, 110, False), rng.integers(0, 2 ** 63, 3, np.uint64)]))
            for _ in range(90)]
    parent = list(range(90))
    for a, b in similarity.tree_links(sets):
        parent = [parent[b] if p == parent[a] else p for p in parent]
    for a in range(90):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                assert parent[a] == parent[b]


@pytest.mark.parametrize("together", [20_000, 2])
def test_repeats_match_every_window(docs, none, monkeypatch, together):
    monkeypatch.setattr(repeats.sorted_runs, "__defaults__", (together,))
    seen, expected = set(), {}
    for doc, text in sorted(texts_of(docs).items()):
        data = text.encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen.update(windows)
        expected[doc] = (len(data), len(gone), sum(j - 1 not in gone for j in gone),
                         bytes(b for j, b in enumerate(data) if j not in gone))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in repeats.remove_repeats(docs).collect()}
    assert found == expected
    assert repeats.remove_repeats(none).count() == 0


def test_surroundings_are_sorted_in_little_memory():
    n, rng = 50_000, np.random.default_rng(3)
    common = rng.integers(97, 123, (n // 4, 76), np.uint8)  # made-up letters around each anchor
    around = common[np.arange(n) // 4]
    around[np.arange(n), rng.integers(0, 76, n)] = 65
    rows = pd.DataFrame({"doc_id": np.arange(n), "code": np.arange(n) // 4, "ats": [np.zeros(1, np.int64)] * n,
                         "anchor": 13, "windows": 27, "around": list(map(bytes, around))})
    tracemalloc.start()
    try:
        found = repeats.earlier_runs_in_turn(rows)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40 * sum(map(len, rows["around"]))
    # Anchors do not depend on each other, so each part of them gives its own rows.
    pd.testing.assert_frame_equal(
        found[found["doc_id"] < 400].sort_values(["doc_id", "start"], ignore_index=True),
        repeats.earlier_runs(rows[:400]).sort_values(["doc_id", "start"], ignore_index=True))


def test_suffixes_sort_like_bytes():
    rng = random.Random(2)
    data = bytes(rng.choices(b"ab", k=400))
    starts = np.arange(350)
    groups = np.repeat([0, 1, 2], [1, 200, 149])
    order = repeats.sort_suffixes(repeats.HashedText(data), starts, groups, 50)
    for group in range(3):
        own = order[groups == group].tolist()
        assert own == sorted(starts[groups == group].tolist(), key=lambda i: data[i:i + 50])


@pytest.mark.parametrize("block", [20_000, 2])
def test_benchmark_passages_match_every_place(spark, docs, none, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_ITEMS", block)
    texts = texts_of(docs)
    items = [(1, texts[0][-80:]), (2, "one"), (10, None), (11, texts[9]), (12, "Nothing of this is anywhere")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for row in contamination.find_contamination(docs, benchmark).collect():
        words, hit, found = split(texts[row.doc_id]), set(), set()
        for item, text in items:
            own = split(text)
            for i in range(max(1, len(own) - 12) if own else 0):
                window = own[i:i + 13]
                for j in range(len(words) - len(window) + 1):
                    if words[j:j + len(window)] == window:
                        hit.update(range(j, j + len(window)))
                        found.add(str(item))
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(found))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
        assert found <= set(row.near_items)
    assert contamination.find_contamination(none, benchmark).count() == 0
    assert not contamination.find_contamination(docs, benchmark.limit(0)).where("contaminated").count()


@pytest.mark.parametrize("block", [20_000, 1])
def test_benchmark_passages_in_repeated_rows(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_ITEMS", block)
    rows = [(1, "red green"), (1, "red green"), (1, "blue"), (None, "green"), (None, None), (None, "red green blue")]
    found = contamination.find_contamination(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(1, "red green"), (None, "blue"), (3, None)], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r.n_items) for r in found) == [
        (0, 0, 0, 0), (0, 1, 0, 0), (0, 3, 3, 2), (1, 1, 1, 1), (1, 2, 2, 1), (1, 2, 2, 1)]


def test_archives_give_back_every_page(spark):
    html = ["<p>é</p>" * 500, "short", None, "", "WARC/1.1\r\n\r\n0\r\n\r\n", "short", "x" * 9000, "short"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://a/{i}\r\nX: y", t, "clash")
                                   for i, t in enumerate(html)], "page_id long, url string, html string, n string")
    folder = f"{shared_folder(spark)}/archive-test-{random.random()}"
    warc.write_archives(pages, folder, segment_bytes=700)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(found) == len(html)
    for i, text in enumerate(html):
        data = (text or "").encode()
        last = max(j for j, t in enumerate(html) if (t or "") == (text or ""))
        row = found[i]
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if last == i else ("revisit", last))
        assert last != i or bytes(row.payload) == data
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_broken_archives_are_refused():
    with pytest.raises(ValueError):
        warc.dechunked(b"5\r\nabc\r\n0\r\n\r\n")
    with pytest.raises(ValueError):
        list(warc.parse_archive(io.BytesIO(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n")))


@needs_tokenizer
def test_packed_pieces_cover_every_id(docs, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts, ids, places = texts_of(docs), {}, {}
    for doc, text in texts.items():
        ids[doc] = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
    rows = packing.pack_documents(docs, TOKENIZER, size=256).collect()
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        part = ids[row.doc_id][row.start:row.start + row.length]
        assert (len(part), zlib.crc32(part.tobytes())) == (row.length, row.ids_crc32)
        assert row.doc_tokens == len(ids[row.doc_id])
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack_documents(none, TOKENIZER).count() == 0


@needs_tokenizer
def test_special_tokens_inside_texts():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    marks = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    texts = [f"One two{mark}three {mark.upper()} é." for mark in marks] + [" ".join(marks), "plain text"]
    assert tokens.encoder(TOKENIZER)([t.encode() for t in texts]) == [
        np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


@needs_tokenizer
def test_context_limits_match_sums(docs):
    n = [r.n_tokens for r in lengths.token_lengths(docs, TOKENIZER).collect()]
    rows = lengths.context_limits(lengths.token_lengths(docs, TOKENIZER)).collect()
    assert {r.max_tokens for r in rows} == set(n)
    for r in rows:
        assert r.kept_tokens == sum(min(x, r.max_tokens) for x in n)
        assert r.lost_tokens == sum(n) - r.kept_tokens
        assert (r.n_docs, r.n_whole) == (n.count(r.max_tokens), sum(x <= r.max_tokens for x in n))


def test_personal_data_and_learned_keys(spark, none):
    # Addresses, numbers and keys made up for the test.
    texts = ["mail a.b@c.org, call +1 (555) 123-4567 or 4111 1111 1111 1111", "300.1.1.1 but 10.0.0.1é 10.0.0.2",
             None, "", "a@b a@b.c%x@y.org", "9" * 5000 + "@" + "a" * 5000]
    texts += [f'token = "{hashlib.sha1(str(i).encode()).hexdigest()}" é' for i in range(30)]
    texts += ['é token = "qWeRt12345zZ" end', "seen 12345678 only"]
    found = identifiers.find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: r[1] for r in found.select("doc_id", identifiers.spans_text(found["found"])).collect()}
    assert spans[0] == "email:5:14,phone:21:38,card:42:61"
    assert spans[1] == "ip:14:22,ip:24:32"
    assert (spans[2], spans[3], spans[5], spans[37]) == ("", "", "", "")
    assert spans[4] == "email:4:9,email:9:17"
    assert spans[36] == "learned:11:23"
    assert identifiers.find_identifiers(none).count() == 0


def test_known_personal_data_teaches_contexts(spark):
    # Numbers and addresses made up for the test; no text holds a key.
    texts = [f"the day, ring me at +1 (555) 010-{i:04d} or the mailbox: u{i}@example.org" for i in range(12)]
    texts += ["ring me at 555-123-4567 now", "Ring me at (555) 123 4567.", "mailbox: jo.doe@localhost", "at 1234-5678",
              "the 1234-5678"]
    texts += [f"the +1 (555) 011-{i:04d} was at +1 (555) 012-{i:04d}" for i in range(9)]
    texts += ["the word at the door of the house at the end of the road at the sea"] * 9
    found = identifiers.find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: r[1] for r in found.select("doc_id", identifiers.spans_text(found["found"])).collect()}
    assert [spans[i] for i in range(12, 17)] == ["learned:11:23", "learned:11:25", "learned:9:25", "", ""]


def test_licence_templates(docs):
    automaton = licenses.Automaton("Licensed <<beginOptional>>freely<<endOptional>> by <<var;words=1-2>> only")
    for text, end in (("licensed by me only", 4), ("Licensed, freely by you two only!", 6), ("licensed by only", -1),
                      ("licensed freely by one two three only", -1)):
        assert automaton.match(licenses.to_words(text.encode()), 0) == end
    rows = licenses.find_licenses(docs.sparkSession.createDataFrame([
        (1, "x CC-BY, cc by cc by"), (2, None), (3, "Licensed under the Apache License, Version 2.0."),
        (4, "the Apache License 2.0")], "doc_id long, text string")).collect()
    found = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) for r in rows}
    assert found[1] == (3, 1, 5, "cc-by", "cc-by", 0.5)
    assert found[2] == found[4] == (0, None, None, "", "", 0.0)
    assert found[3] == (0, None, None, "", "apache-2.0", 1.0)


def test_common_licences_need_their_whole_wording(spark):
    def filled(template):
        return re.sub("<<var[^>]*>>", "software", re.sub("<<(begin|end)Optional>>", " ", template))

    mit, rest = filled(licenses.MIT_GRANT), filled(licenses.MIT_WARRANTY)
    bsd, names, end = map(filled, (licenses.BSD_GRANT, licenses.BSD_NAMES, licenses.BSD_WARRANTY))
    cases = [(mit + rest, "mit"), (mit + "The Software shall be used for Good, not Evil. " + rest, "json"), (mit, ""),
             (bsd + end, "bsd-2-clause"), (bsd + names + end, "bsd-3-clause"), (filled(licenses.ISC), "isc"),
             ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
             ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
              "either version 2.1 of the License, or later", "gpl,lgpl-2.1"),
             ("Licensed under the GNU Affero General Public License v3.0", "agpl-3.0,gpl"),
             ("Licensed under the GNU General Public License, version 2", "gpl,gpl-2.0"),
             ("Licensed under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
             ("Licensed under CC BY-SA 4.0", "cc-by,cc-by-sa-4.0"), ("Released under CC0 1.0", "cc0-1.0")]
    found = licenses.find_licenses(spark.createDataFrame(
        [(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")).collect()
    labels = {r.doc_id: r.labels for r in found}
    assert [labels[i] for i in range(len(cases))] == [label for _, label in cases]


def test_quality_counts_and_outliers(spark, none):
    assert quality.text_counts("é b é b é b\nx\nx\n \n".encode())[:5] == (8, 8, 0, 1, 6)
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(60, 300))), "en", None) for i in range(400)]
    rows += [(1000 + i, " ".join(w + "###" for w in rng.choices(words, k=100)), "en", None) for i in range(40)]
    rows += [(2000, None, None, None), (2001, "few words", "en", "x")]
    judged = quality.judge_documents(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in judged if not r.kept} == {*range(1000, 1040), 2000, 2001}
    assert {r.doc_id for r in judged if r.base_failed} == {2000, 2001}
    assert quality.judge_documents(none).count() == 0


def test_quality_judges_small_sources(spark):
    # Texts made up for the test: 40 sources with 6 plain ones each, two with one full of symbols.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(60, 300))), "de", f"s{i % 40}") for i in range(240)]
    rows += [(1000 + i, " ".join(w + "###" for w in rng.choices(words, k=100)), lang, "s1")
             for i, lang in enumerate(["de", "fr"])]
    judged = quality.judge_documents(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(judged) == len(rows)
    assert {r.doc_id for r in judged if r.outlier} == {1000, 1001}


def test_toxicity_on_held_out_texts(spark, docs):
    # Insults made up for the test.
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghi", k=5)) for _ in range(500)]
    rows = []
    for i in range(1200):
        text = rng.choices(words, k=40)
        if i % 5 == 0:
            text[rng.randrange(40)] = rng.choice(["zumbling", "quorfish"])
            text[rng.randrange(40)] = rng.choice(["zumblimg", "quorfish"])
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    table = spark.createDataFrame([*rows, (5000, None, 0)], "doc_id long, text string, toxic int")
    scored = toxicity.score_documents(table.drop("toxic"), table.select("doc_id", "toxic")).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in scored)
    wrong = sum(r.predicted != int(r.doc_id % 5 == 0 and r.doc_id < 5000) for r in scored if r.held_out)
    assert wrong <= 3
    assert not any(r.predicted for r in toxicity.score_documents(docs, table.select("doc_id", "toxic").limit(0)).collect())
    assert toxicity.Lexicon(["stupid"]).nearest("stupld") == ("stupid", 1)
    assert toxicity.Lexicon(["stupid"]).nearest("stubborn") is None
    assert toxicity.is_quoted('he said "you fool" twice', 13, 17)
    assert not toxicity.is_quoted("you fool twice", 4, 8)
