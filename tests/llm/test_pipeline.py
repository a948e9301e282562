"""The corpus pipeline on small made-up documents with one fault each."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.test_operators import made_up


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    good, bad = made_up(70, 120), [w.upper() + "!!" for w in made_up(71, 60)]
    random = np.random.default_rng(7)
    text = lambda words, n=60: " ".join(random.choice(words, n))
    docs = [(i, text(good if i % 3 else bad), "web" if i % 2 else "books") for i in range(600)]
    item = made_up(72, 25)
    docs += [(1000, docs[1][1], "web"), (1001, docs[1][1] + " end", None), (1002, f"{text(good)} {' '.join(item)} {text(good)}", "web")]
    docs += [(1003, text(good) + " password: Made1Up2For3Test4", "web"), (None, text(good), "web"), (1004, None, "web"), (1005, "", "web")]
    # Columns named like those that the stages work with.
    rows = [(*d, "en", len(d[1] or ""), 5.0, "mine", [1]) for d in docs]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, p_top double, similarity string, "
                          "item_ids array<int>").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(500)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_removes_its_fault_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, before = {}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.Workspace(spark, name).save(stage(spark, before, folder), "out")
        assert after.columns == docs.columns
        kept[name], before = {r["doc_id"]: r for r in after.collect()}, after
    clean = {i for i in range(600) if i % 3}
    assert len(clean & set(kept["quality"])) > 0.97 * len(clean) and not {i for i in range(0, 600, 3)} & set(kept["quality"])
    last = set(kept["near-duplicates"])
    assert len({1, 1000, 1001} & last) == 1 and clean - {1} & set(kept["quality"]) <= last
    assert last - set(kept["decontamination"]) == {1002}
    masked = kept["secrets"][1003]
    assert masked["text"].endswith("[secret]") and masked["n_chars"] == len(masked["text"])
    assert all((r["p_top"], r["similarity"], r["item_ids"]) == (5.0, "mine", [1]) for r in kept["secrets"].values())


def test_the_whole_run_mixes_what_is_left(spark, folder):
    out = corpus_pipeline.run(spark, folder).toPandas()
    assert len(out) and (out.copies > 0).all() and 1002 not in set(out.doc_id) and not set(out.doc_id) & set(range(0, 600, 3))


@pytest.mark.parametrize("number", range(5))
def test_stages_take_an_empty_table(spark, folder, number):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert corpus_pipeline.STAGES[number][1](spark, docs, folder).count() == 0
