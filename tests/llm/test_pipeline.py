"""Each pipeline stage on odd documents: without ids, with shared ids, repeated and empty ones."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK = "how many tall trees stand behind the old stone bridge near the quiet northern harbour"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, None if t is None else len(t)) for i, t in rows], SCHEMA)


def kept(docs) -> Counter:
    assert docs.columns == pipeline.COLUMNS
    return Counter((r.doc_id, r.text) for r in docs.collect())


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghi", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A folder with made-up labelled texts, some with an invented insult, and a benchmark item."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(i) + (" zumbling quorfish" if i % 5 == 0 else "")) for i in range(600)]
    rows += [(None, "zumbling quorfish zumbling"), (7000, None), (7001, ""), (7002, BENCHMARK), (7003, prose(1))]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_toxic_documents_go_whatever_their_id(spark, root):
    toxic, clean = "you zumbling quorfish", prose(9000)
    docs = documents(spark, [*((i, prose(i) + " zumbling quorfish" * (i % 5 == 0)) for i in range(400)),
                             (None, toxic), (9000, toxic), (9000, clean), (9000, clean), (None, None), (9001, "")])
    found = kept(pipeline.drop_toxic(spark, docs, root))
    assert found == Counter([*((i, prose(i)) for i in range(400) if i % 5), (9000, clean), (9000, clean), (None, None),
                             (9001, "")])


def test_one_of_each_group_of_near_copies_stays(spark, root):
    a, b, c = prose(1, 200), prose(2), prose(3)
    near = a + " end"
    docs = documents(spark, [(5, a), (3, near), (None, a), (8, b), (8, b), (8, c), (None, None), (None, ""), (None, c + " x")])
    found = kept(pipeline.drop_near_copies(spark, docs, root))
    assert found == Counter([(3, near), (8, b), (8, c), (None, None), (None, "")])


def test_contaminated_documents_go_whatever_their_id(spark, root):
    docs = documents(spark, [(1, BENCHMARK), (None, "so " + BENCHMARK), (1, "clean"), (1, "clean"), (None, None), (2, "")])
    found = kept(pipeline.drop_contaminated(spark, docs, root))
    assert found == Counter([(1, "clean"), (1, "clean"), (None, None), (2, "")])


def test_identifiers_are_redacted_whatever_the_id(spark, root):
    # Addresses made up for the test.
    docs = documents(spark, [(1, "mail a@b.org"), (1, "mail a@b.org"), (1, "c@d.org é"), (None, "to 10.0.0.1"), (None, None),
                             (2, "")])
    stage = pipeline.redact_identifiers(spark, docs, root)
    assert kept(stage) == Counter([(1, "mail [EMAIL]"), (1, "mail [EMAIL]"), (1, "[EMAIL] é"), (None, "to [IP]"),
                                   (None, None), (2, "")])
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in stage.collect())


def test_filters_pass_an_empty_table(spark, root):
    for name, stage in pipeline.STAGES[:-1]:
        assert kept(stage(spark, documents(spark, []), root)) == Counter(), name


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="no vocabulary file")
def test_whole_pipeline(spark, root):
    rows = pipeline.run(spark, root).collect()
    assert {r.doc_id for r in rows} == {i for i in range(600) if i % 5} | {7000, 7001}
    assert sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())
