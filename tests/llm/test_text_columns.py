"""Token counts, infill texts and whitening against plain computations on small made-up rows."""

import hashlib
import os
import random
import re
import string

import numpy as np
import pytest

from keelson.llm import infill, tokens, whitening


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


ODD_TEXTS = [None, "", " ", "a", "one <P> mark", "<s> </s>", "é𝒳\x00\n\t中文 ▁", "x" * 3000, "word " * 2000, "ab1-" * 900]


def drawn_texts(seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(length))
            for letters in ("a", "a ", "the \n", "aé中𝒳▁<s>", string.printable) for length in (1, 7, 60, 500)]


@pytest.mark.parametrize("chunk, overlap", [(5, 1), (16, 4), (64, 16)])
def test_spliced_chunks_give_the_tokens_of_the_whole(model_path, chunk, overlap):
    with open(model_path, "rb") as file:
        encoder = tokens.PieceEncoder(file.read(), chunk, overlap)
    for text in drawn_texts(chunk) + [t for t in ODD_TEXTS if t]:
        assert [int(i) for run in encoder.token_runs(text) for i in run] == encoder.processor.encode(text)


def test_token_counts_of_odd_rows(spark, model_path):
    from sentencepiece import SentencePieceProcessor
    plain = SentencePieceProcessor(model_file=model_path)
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS), (1, ""), (None, "no id")], "doc_id long, text string")
    out = tokens.token_report(docs, model_path, limit=500).collect()
    want = sorted((i or -1, len((t or "").encode()), len(plain.encode(t or ""))) for i, t in [*enumerate(ODD_TEXTS), (1, ""), (None, "no id")])
    assert sorted((r["doc_id"] or -1, r["n_bytes"], r["n_tokens"]) for r in out) == want
    assert all(r["over_limit"] == (r["n_tokens"] > 500) for r in out)
    clash = docs.withColumnRenamed("doc_id", "n_tokens").limit(0)
    assert tokens.count_tokens(clash, model_path).dtypes == [("n_tokens", "bigint"), ("text", "string")]
    assert tokens.count_tokens(clash, model_path).count() == 0


def plain_infill(doc_id, text):
    """The infill form, written out for one document."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(v % (len(units) + 1) for v in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infill_forms_match_a_plain_cut(spark, monkeypatch):
    monkeypatch.setattr(infill, "_SLICE_BYTES", 2000)
    texts = ODD_TEXTS + drawn_texts(3) + ["<<P", "S><M", "<S text <P end <M"] * 20
    rows = [*enumerate(texts), (None, "no id at all")]
    docs = spark.createDataFrame([(i, t, "extra", 7) for i, t in rows], "doc_id long, text string, form string, units int")
    made = infill.fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "form", "units", "prefix_chars", "middle_chars"]
    got = {r["doc_id"]: (r["units"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"]) for r in made.collect()}
    assert got == {i: plain_infill(i, t) for i, t in rows}
    assert {form for _, form, *_ in got.values()} == {"plain", "psm", "spm"}
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    report = {r["doc_id"]: (r["output_sha256"], r["restored_sha256"]) for r in infill.infill_report(docs).collect()}
    assert report == {i: (digest(got[i][4]), digest(t)) for i, t in rows}
    assert infill.infill_report(docs.limit(0)).count() == 0


def test_axes_of_close_and_equal_eigenvalues():
    draw = np.random.default_rng(4)
    turn = np.linalg.qr(draw.normal(size=(24, 24)))[0]
    values = np.linspace(9, 1, 24)
    values[3:6], values[10:12] = values[3] * (1 - np.arange(3) * 1e-7), values[10]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.refined_axes(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * 9 * 24
    assert np.abs(axes.T @ axes - np.eye(24)).max() < 1e-13
    assert np.abs(axes.T @ matrix @ axes - np.diag(found)).max() < 1e-12


def test_whitened_vectors_match_a_direct_solution(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0] + 1).astype(np.float32)
    vectors[7] = vectors[8]
    odd = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [float("nan")] * 6), (904, [None] * 6), (905, [float("inf")] + [0.0] * 5)]
    data = [(i, [float(v) for v in row]) for i, row in enumerate(vectors)] + odd
    frame = spark.createDataFrame(data, "vec_id long, embedding array<float>").repartition(5)
    out = whitening.whitening_report(frame).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    white = out.whitened.to_numpy().reshape(300, 5)
    direct = centred @ axes / np.sqrt(values)
    assert np.abs(white - direct * np.sign((white * direct).sum(axis=0))).max() < 1e-9
    assert np.allclose(out.explained.to_numpy()[:5], values / centred.var(axis=0).sum(), rtol=1e-12)
    assert (out.deviation.to_numpy()[::5] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert out.n.eq(300).all() and out.identity_error.max() < 1e-12 and out.component.max() == 5
    appended = whitening.whiten(frame, whitening.fit_whitening(frame)).toPandas().set_index("vec_id").whitened
    assert all(appended[i] is None for i, _ in odd) and np.allclose(appended[3], white[3])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_nothing_to_whiten(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert whitening.whitening_report(frame).count() == 0
    assert whitening.whiten(frame, whitening.fit_whitening(frame)).count() == len(rows)
