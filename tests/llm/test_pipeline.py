"""The corpus pipeline on a small folder: what goes, what stays, and going on after a failure.

Texts, insults and keys are made up for the test.
"""

from __future__ import annotations

import random
import uuid

import pytest

import corpus_pipeline
from brandcast.session import shared_path
from brandcast.sources import storage


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(2)
    prose = lambda n=60: " ".join(rng.choice("river stone cloud garden window letter market engine".split())
                                  + str(rng.randrange(400)) for _ in range(n))
    texts = [prose() for _ in range(120)]
    texts[100:120] = [f"{prose(20)} vile horrid scum {prose(20)}" for _ in range(20)]  # toxic
    texts[50] = texts[10]  # an exact copy
    texts[51] = texts[11] + " end"  # a near copy
    texts[52] = prose() + " password=Zq8hT2kLw9"
    texts += [None, ""]
    rows = [(i, t, None if t is None else len(t), f"k{i}", f"d{i}", i) for i, t in enumerate(texts)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kept string, `_digest` string, "
                                "secrets long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(100 <= i < 120)) for i in range(120)],
                          "doc_id long, quality long, toxic long").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_keep_clean_documents_with_all_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = [set(range(100, 120)), {10, 120}, {51}, set()]
    left = set(range(122))
    for (name, stage), lost in zip(corpus_pipeline.STAGES, gone):
        columns = docs.columns
        docs = stage(spark, docs, folder).cache()
        left -= lost
        rows = {r.doc_id: r for r in docs.collect()}
        assert set(rows) == left, name
        assert docs.columns == columns
        assert all((r["kept"], r["_digest"], r["secrets"]) == (f"k{i}", f"d{i}", i) for i, r in rows.items())
    assert "Zq8hT2kLw9" not in rows[52].text and rows[52].n_chars == len(rows[52].text)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == left


def test_a_failed_run_goes_on_after_its_last_stage(spark, folder, monkeypatch):
    calls = []

    def stage(name, broken=False):
        def run(spark, docs, folder):
            calls.append(name)
            if broken:
                raise RuntimeError("made up")
            return docs.where(f"doc_id % {len(name)} = 0")
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("ab"), stage("abc"), stage("abcde", broken=True)])
    name = f"resumed-{uuid.uuid4().hex}"
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, name)
    root = shared_path(spark, "corpus", name)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("ab"), stage("abc"), stage("abcde")])
    for _ in range(2):
        got = corpus_pipeline.run(spark, folder, name).collect()
        assert {r.doc_id for r in got} == {0, 30, 60, 90, 120}
    assert calls == ["ab", "abc", "abcde", "abcde"]
    assert "2-abcde" in storage.list_children(spark, root)


def test_intermediate_data_goes_when_the_run_ends(spark, folder):
    before = {kind: storage.list_children(spark, shared_path(spark, kind)) for kind in ("llm", "components", "stage")}
    name = f"whole-{uuid.uuid4().hex}"
    assert corpus_pipeline.run(spark, folder, name).count() > 90
    assert storage.list_children(spark, shared_path(spark, "corpus", name)) == ["4-packing"]
    assert before == {kind: storage.list_children(spark, shared_path(spark, kind)) for kind in before}
