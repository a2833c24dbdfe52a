"""The stages of the corpus pipeline on odd rows and on columns named like those the stages add."""

import random

import pytest

from corpus_pipeline import STAGES, run

EXTRA = ["_id", "_tag", "_gone", "listed", "copies", "taken_id", "n_removed", "n_lines", "kept", "copy"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents, annotations and one benchmark item."""
    rng = random.Random(21)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))
    item, copied = text(20), text(60)
    texts = [text(60) for _ in range(60)] + [copied, copied, text(20) + " " + item, None, "", text(30_000)]
    rows = [(i, t, "en", [None, "a", "b"][i % 3], len(t or ""), *(f"{c}{i}" for c in EXTRA)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
    base = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, rows[3]], schema).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_stage(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = stage(spark, docs, folder)
    assert sorted(left.columns) == sorted(docs.columns)
    rows = left.collect()
    same = [c for c in EXTRA if c != "copy" or "mixing" not in name]
    assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in same)
    ids = {r.doc_id for r in rows}
    if "mixing" not in name:
        assert set(range(60)) <= ids and 65 in ids
    if name in ("line dedup", "near-duplicate removal"):
        assert 60 in ids and 61 not in ids
    if name == "benchmark decontamination":
        assert ids == set(range(66)) - {62}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_run(spark, folder):
    ids = {r.doc_id for r in run(spark, folder).collect()}
    assert ids and not ids & {61, 62}
