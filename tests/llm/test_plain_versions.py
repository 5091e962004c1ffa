"""Corpus jobs compared with short, slow versions on random texts made up for the tests."""

from __future__ import annotations

import gzip
import io
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from payscope.llm import identifiers, licenses, packing, quality, toxicity, warc
from payscope.llm.common import shared_folder

WORD = r"[^\x20\x09-\x0D]+"


def random_texts(parts: list[str], gaps: list[str], seed: int, longest: int = 150, n: int = 250) -> list[str | None]:
    rng = random.Random(seed)
    texts = ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randint(1, longest))) for _ in range(n)]
    return [*texts, texts[0], None, "", " \n "]


def table_of(spark, texts):
    """One row per text and, at the end, two more of the first, one of them without an id."""
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    return spark.createDataFrame([(i, t, "en", "web", "clash") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_words string")


def test_quality_counts(spark):
    texts = random_texts(["a", "b##", "<é|", "dd", "e$"], [" ", " ", "\n", "\t", "\n\n", " "], 1)
    found = quality.judge_documents(table_of(spark, texts)).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        text = texts[row.doc_id or 0] or ""
        words = re.findall(WORD, text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_licence_phrases(spark):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    texts = random_texts(["CC", "by", "General", "public", "license", "all", "Rights", "reserved", "é", "cc by"],
                         [" ", "-", ", ", "\n", "é"], 2, longest=40)
    found = licenses.find_licenses(table_of(spark, texts)).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id or 0] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if tuple(words[i:i + len(phrase)]) == phrase]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row.labels.split(","))


def luhn_valid(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> str:
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for number, (kind, pattern) in enumerate(patterns.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": all(int(p) < 256 for p in match[0].split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and luhn_valid(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((match.start(), number, f"{kind}:{match.start()}:{match.end()}"))
    return ",".join(span for _, _, span in sorted(found))


def test_personal_data_spans(spark):
    # Addresses and numbers made up for the test; some texts are longer than the sections they are searched in.
    parts = ["a.b@c.org", "x@y", "é", "word", "two words", "1.2.3.4", "10.0.0.256", "4111 1111 1111 1111", "12", "7-7",
             "+1 (555) 010-0199", "+49 30", "@", "5500-0000-0000-0004", "😀", "(", "00.1.2.3.4.5.6"]
    gaps = [" ", " ", "", ".", "-", ", ", "\n", " at "]
    texts = random_texts(parts, gaps, 3) + random_texts(parts, gaps, 4, longest=9000, n=12)
    assert max(len(t or "") for t in texts) > 4 * identifiers.SECTION
    found = identifiers.find_identifiers(table_of(spark, texts))
    rows = found.select("doc_id", identifiers.spans_text(F.col("base")).alias("base")).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row.base == plain_spans(texts[row.doc_id or 0] or "")


def test_personal_data_in_a_very_long_text(spark):
    # A made-up text of a million characters in which every third word is a number.
    text = "call me at 555-0100 or " * 45_000
    start = time.monotonic()
    found = identifiers.find_identifiers(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert len(found) == 1
    assert time.monotonic() - start < 120


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_terms():
    rng = random.Random(7)
    terms = sorted({"".join(rng.choices("abc", k=rng.randint(3, 8))) for _ in range(60)})
    lexicon = toxicity.Lexicon(terms)
    for _ in range(3000):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 9)))
        near = [(n, term) for term in terms if (n := edits(word, term)) <= (len(term) >= 5)]
        assert lexicon.nearest(word) == (min(near)[::-1] if near else None)


@pytest.mark.parametrize("together", [100_000, 3])
def test_every_piece_has_its_own_place(spark, together):
    rng = random.Random(9)
    lengths = [100] * 300 + rng.choices(range(1, 101), k=500) + [3] * 400
    pieces = spark.createDataFrame([(i // 2, 0, n, 7, n) for i, n in enumerate(lengths)],
                                   "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
    rows = packing.pack(pieces, 100, together).collect()
    assert Counter(r.length for r in rows) == Counter(lengths)
    taken = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == taken[row.sequence_id]
        taken[row.sequence_id] += row.length
    assert max(taken.values()) <= 100
    assert len(taken) <= 1.02 * sum(lengths) / 100 + 1


def test_long_pages_fill_several_archives(spark):
    page = "".join(random.Random(3).choices("abc \n", k=200_000))
    folder = f"{shared_folder(spark)}/long-pages-{random.random()}"
    warc.write_archives(spark.createDataFrame([(1, "u", page), (2, None, "x")], "page_id long, url string, html string")
                        .coalesce(1), folder, segment_bytes=1000, records_per_file=20)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).collect()
    assert len(files) > 10
    assert all(len(gzip.decompress(f.content)) < 20 * 1600 for f in files)
    assert sum(len(list(warc.parse_archive(gzip.open(io.BytesIO(f.content))))) for f in files) > 200
    assert {r.page_id: bytes(r.payload).decode() for r in warc.read_archives(spark, folder).collect()} == {1: page, 2: "x"}
