"""Toxicity scores from a learned lexicon, with misspellings and quotation taken into account."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.common import stored, text_columns

WORD = re.compile(r"[^\W_]+(?:[@$!0-9*'][^\W_]+)*")
OPENING, CLOSING = "\"“«„", "\"”»“"
#: Verbs that introduce the words of somebody else.
REPORTING = frozenset("said says wrote called quoted quote dijo sagte schrieb dit écrit".split())
#: Words to each side of a term that decide whether it is quoted.
CONTEXT = 6
FEATURES = ["terms", "misspelled", "quoted", "distinct", "density"]
REMEMBERED_WORDS = 300_000


def shortened(word: str) -> set[str]:
    """``word`` and what remains of it without one of its letters."""
    return {word, *(word[:i] + word[i + 1:] for i in range(len(word)))}


class Lexicon:
    """A trie of terms, searched for a word by its Levenshtein automaton.

    A state of the automaton is the row of edit distances between the word and
    the path walked in the trie. Branches whose distances all exceed the limit
    are left. A term that ends in ``*`` stands for every word that begins with it.
    """

    def __init__(self, terms: list[str], least_for_edits: int = 5):
        self.root: dict = {}
        self.halves, self.shortened, self.exact, self.stems = set(), set(), set(), set()
        self.least = least_for_edits
        for term in terms:
            node, mark = self.root, ""
            if term.endswith("*"):
                term, mark = term[:-1], "*"
            for letter in term:
                node = node.setdefault(letter, {})
            node[mark] = term
            (self.stems if mark else self.exact).add(term)
            if not mark and len(term) >= least_for_edits:  # one edit leaves one half as it is
                half = len(term) // 2
                self.halves |= {(len(term), term[:half], ""), (len(term), "", term[half:])}
                self.shortened |= shortened(term)
        self.stems = tuple(self.stems)

    def _may_be_misspelled(self, word: str) -> bool:
        """Whether a term can be one edit away: it shares a half, and is equal but for a letter of each."""
        return any((n, word[:n // 2], "") in self.halves or (n, "", word[n // 2 - n:]) in self.halves
                   for n in range(max(self.least, len(word) - 1), len(word) + 2)) \
            and not self.shortened.isdisjoint(shortened(word))

    def nearest(self, word: str, limit: int = 1) -> tuple[str, int] | None:
        """The term within ``limit`` edits of ``word`` and its distance; the nearest, then the first."""
        if not self._may_be_misspelled(word):
            if word not in self.exact and not word.startswith(self.stems):
                return None  # nothing in the trie can be near
            limit = 0
        best, todo = None, [(self.root, list(range(len(word) + 1)))]
        while todo:
            node, row = todo.pop()
            term = node.get("")
            if term is not None and row[-1] <= (limit if len(term) >= self.least else 0):
                best = min(best or (2 * limit + 2, ""), (row[-1], term))
            stem = node.get("*")
            if stem is not None and word.startswith(stem):
                best = min(best or (1, stem), (0, stem))
            for letter, child in node.items():
                if letter not in ("", "*"):
                    new = [row[0] + 1]
                    for i, w in enumerate(word):
                        new.append(min(new[i] + 1, row[i + 1] + 1, row[i] + (w != letter)))
                    if min(new) <= limit:
                        todo.append((child, new))
        return best and (best[1], best[0])


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the words around a term put it in quotation marks or in another's mouth."""
    before = text[max(0, start - 12 * CONTEXT):start].split("\n")[-1].split()[-CONTEXT:]
    after = text[end:end + 12 * CONTEXT].split("\n")[0].split()[:CONTEXT]
    opened = any(w[0] in OPENING for w in [*before, text[start - 1:start] or " "])
    closed = any(w.rstrip(".,;:!?)")[-1:] in CLOSING and w.strip(".,;:!?)") for w in after) \
        or text[end:end + 1] in CLOSING and end < len(text)
    return opened and closed or any(w.strip(".,:;").lower() in REPORTING for w in before[-2:])


def term_features(docs: DataFrame, terms: list[str], keep: list[str]) -> DataFrame:
    """Counts of lexicon terms in every whole text: as written, misspelled and quoted."""

    def make():
        lexicon, known = Lexicon(terms), {}

        def one(raw: bytes):
            text = raw.decode("utf-8", "replace")
            plain = text.lower()
            words = WORD.findall(plain)
            distinct = set(words)
            for word in distinct.difference(known):
                known[word] = lexicon.nearest(word)
            exact = fuzzy = quoted = 0
            found = set()
            if any(map(known.get, distinct)):
                same = len(plain) == len(text)
                for m in WORD.finditer(plain):
                    if hit := known[m[0]]:
                        found.add(hit[0])
                        if is_quoted(text if same else plain, m.start(), m.end()):
                            quoted += 1
                        elif hit[1]:
                            fuzzy += 1
                        else:
                            exact += 1
            return (float(exact), float(fuzzy), float(quoted), float(len(found)),
                    (exact + fuzzy) / max(1, len(words)))

        def batch(texts: list[bytes]):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            return list(zip(*map(one, texts), strict=True))

        return batch

    return text_columns(docs, keep, ", ".join(f"{f} double" for f in FEATURES), make)


def learn_terms(texts: DataFrame, min_share: float = 0.01, min_ratio: float = 20.0,
                stem: int = 6) -> list[str]:
    """Words found in at least ``min_share`` of the toxic texts and far more often than in others.

    ``texts`` has ``text`` and ``toxic``. Longer words also count under their
    first ``stem`` letters (``stem*``), which gathers the inflected forms of a
    term. At most (words per toxic text / ``min_share``) terms can pass,
    whatever the number of texts.
    """
    found = texts.select("toxic", F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), 1)).alias("words"))
    stems = F.transform(F.filter("words", lambda w: F.length(w) > stem),
                        lambda w: F.concat(F.substring(w, 1, stem), F.lit("*")))
    words = found.select("toxic", F.explode(F.array_distinct(F.concat("words", stems))).alias("word"))
    n = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic:
        return []
    counts = words.groupBy("word").agg(F.sum(F.col("toxic")).alias("a"),
                                       F.sum(1 - F.col("toxic")).alias("b"))
    rare = counts.where((F.col("a") >= max(3, min_share * toxic)) & (F.length("word") >= 3)
                        & (F.col("a") / toxic >= min_ratio * (F.col("b") + 0.5) / max(1, clean)))
    return sorted(r["word"] for r in rare.collect())


def design(rows: np.ndarray) -> np.ndarray:
    """Model inputs: an intercept, counts on a log scale, and whether any term occurs."""
    terms, fuzzy, quoted, distinct, density = rows.T
    return np.column_stack([np.ones(len(rows)), np.log1p(terms), np.log1p(fuzzy), np.log1p(quoted),
                            np.log1p(distinct), np.minimum(10 * density, 1), terms + fuzzy > 0])


def fit(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.5, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    x = design(rows)
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-3] + [ridge] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty
        w = w - np.linalg.solve(hessian, x.T @ (p - labels) + penalty @ w)
    return w


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                    max_labelled: int = 20_000, keep: list[str] | None = None) -> DataFrame:
    """Score every whole text of ``docs`` from 0 to 1 by what ``labels`` marks as toxic.

    ``labels`` has ``doc_id`` and ``toxic``. Documents whose crc32 of the id,
    as text, leaves 2 when divided by 4 are ``held_out`` and never learned
    from. The lexicon and the weights are learned from at most
    ``max_labelled`` of the others, the first by hash; without usable labels
    every document scores 0. Returns the columns ``keep`` (``doc_id``),
    ``held_out``, ``score`` and ``predicted``. A null or empty text has no
    terms; a null id is never held out.
    """
    keep = ["doc_id"] if keep is None else keep
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    sample = labels.where(~held_out & F.col("toxic").isin(0, 1)).select("doc_id", "toxic") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled)
    # At most `max_labelled` pairs of numbers, so they are broadcast.
    taught = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    taught = stored(taught, "labelled-texts")
    terms = learn_terms(taught)
    rows = term_features(taught, terms, ["toxic"]).toPandas() if terms else None
    if terms:
        weights = fit(rows[FEATURES].to_numpy(), rows["toxic"].to_numpy())

    def make_score(frame: DataFrame) -> DataFrame:
        w = [F.lit(float(v)) for v in weights]
        terms_, fuzzy, quoted, distinct, density = map(F.col, FEATURES)
        linear = (w[0] + w[1] * F.log1p(terms_) + w[2] * F.log1p(fuzzy) + w[3] * F.log1p(quoted)
                  + w[4] * F.log1p(distinct) + w[5] * F.least(10 * density, F.lit(1.0))
                  + w[6] * (terms_ + fuzzy > 0).cast("double"))
        return frame.withColumn("score", 1 / (1 + F.exp(-linear)))

    scored = make_score(term_features(docs, terms, keep)) if terms else \
        docs.select(*keep).withColumn("score", F.lit(0.0))
    return scored.select(*keep, held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
