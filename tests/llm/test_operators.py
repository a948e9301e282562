"""Corpus operators against brute force on small made-up rows, odd ones included."""

import hashlib
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from keelson.llm import decontaminate, html, language, lm, mixing, neardup, quality, secrets, vectors, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(seed: int, n: int) -> list[str]:
    """Words without meaning."""
    random = np.random.default_rng(seed)
    return ["".join(random.choice(list("abcdefgh"), 5)) for _ in range(n)]


def shingles(text, k):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def components(ids, linked):
    group = {i: i for i in ids}
    while True:
        new = {i: min([group[i], *(group[j] for j in ids if i != j and linked(i, j))]) for i in ids}
        if new == group:
            return group
        group = new


def test_near_duplicates_match_all_pairs(spark):
    base = made_up(1, 80)
    texts = {1: " ".join(base), 2: " ".join(base), 3: " ".join([*base[:40], "x", *base[40:]]), 4: None, 5: "", 6: " \n ",
             7: "one two", 8: "ONE two", 9: " ".join(made_up(2, 50)), 10: " ".join(base[:60]), 11: " ".join(base[:70])}
    for i in range(12, 40):  # copies with more and more changed words, some of them just below the threshold
        words = list(base)
        for at in np.random.default_rng(i).choice(80, (i - 12) // 6, replace=False):
            words[at] = f"new{i}-{at}"
        texts[i] = " ".join(words)
    sets = {i: shingles(t, 4) for i, t in texts.items()}

    def linked(i, j):
        both = len(sets[i] & sets[j])
        return bool(sets[i]) and bool(sets[j]) and 100 * both >= 80 * len(sets[i] | sets[j])

    rows = neardup.duplicate_groups(spark.createDataFrame([*texts.items(), (None, "no id")], "doc_id long, text string")).collect()
    expected = components(list(texts), linked)
    assert {r["doc_id"]: r["component_id"] for r in rows} == {**expected, None: None}
    assert {r["doc_id"]: r["n_shingles"] for r in rows if r["doc_id"]} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] in (None, r["component_id"])) for r in rows)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert neardup.duplicate_groups(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = " ".join(made_up(3, 40))
    docs = spark.createDataFrame([(1, text, 7), (1, text, 7), (2, text, 8), (3, None, 9), (None, text, 1)], "doc_id long, text string, size long")
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["size"]) for r in kept.collect()) == [(0, 1), (1, 7), (3, 9)]


def test_vector_links_match_all_pairs(spark):
    random = np.random.default_rng(5)
    rows = random.normal(size=(60, 8))
    rows[10:25] = rows[9] + random.normal(size=(15, 8)) * 0.25
    rows[30] = rows[31] = rows[32] * 2
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [(100, None), (101, [0.0] * 8), (102, [float("nan")] + [1.0] * 7), (103, [None] + [1.0] * 7), (104, [])]
    out = {r["vec_id"]: r for r in vectors.vector_groups(
        spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    cosine = unit @ unit.T
    group = components(range(60), lambda i, j: cosine[i, j] >= 0.95)
    for i in range(60):
        assert out[i]["n_links"] == (cosine[i] >= 0.95).sum() - 1 and out[i]["component_id"] == group[i]
    assert all(out[i]["n_links"] == 0 and out[i]["kept"] for i, _ in odd)


def test_dense_groups_joined_by_one_link_are_one(spark):
    random = np.random.default_rng(6)
    angle = np.radians(np.concatenate([np.zeros(700), [7, 23], np.full(700, 30)]))
    rows = random.normal(size=(1402, 16)) * 0.01
    rows[:, 0] += np.cos(angle)
    rows[:, 1] += np.sin(angle)
    rows = np.concatenate([rows, random.normal(size=(1500, 16))])
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    link = unit @ unit.T >= 0.95
    assert link[:701, 701:1402].sum() == 1 and link[700, 701]
    out = vectors.vector_groups(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")).toPandas().set_index("vec_id").sort_index()
    assert (out.component_id[:1402] == 0).all() and (out.n_links == link.sum(axis=1) - 1).all()


def test_audit_sees_rare_lost_links(spark):
    random = np.random.default_rng(8)
    rows = random.normal(size=(2000, 16))
    rows[1990:] = rows[:10] * 2 + random.normal(size=(10, 16)) * 0.01
    grouped = spark.createDataFrame([(i, i, v.tobytes()) for i, v in enumerate(rows)], "node long, component long, vector binary")
    graph = spark.createDataFrame([], "a long, b long, cosine double")
    recall, lost = vectors._audit(grouped, graph, 2000, 0.95, 0, vectors.Workspace(spark, "audit"))
    assert recall == 0 and {tuple(sorted(r)) for r in lost.collect()} == {(i, 1990 + i) for i in range(10)}


# Made-up credentials for the test; none of them opens anything.
SECRETS = ['x Password: "abcdEFGH1234" y', "token=short", "token = " + "q" * 9 + " api_key:zz", "AKIA" + "A1B2" * 4 + " AKIAX",
           "é𝒳 " + "0a1b2c3d" * 5, None, "", "secret=" + "9f" * 20, "plain words only",
           "key aZ3kP9xQ7mB2vN8cT5wR1yL6 end", "id 123e4567-e89b-12d3-a456-426614174000"]


def test_secret_rules_match_a_plain_scan(spark):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    out = {r["doc_id"]: r for r in secrets.secret_report(
        spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")).collect()}
    for i, text in enumerate(SECRETS):
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        listed = ",".join(f"{secrets.KIND_ORDER[k]}:{a}:{b}" for a, k, b in sorted(spans))
        assert out[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert out[9]["spans"] == "entropy:4:28" and out[10]["spans"] == ""


def test_random_keys_of_any_alphabet_are_found(spark):
    # Made-up keys for the test: lower case, upper case, and mixed case with one digit; then harmless names.
    keys = ["k3v9x0q2m7r4t8w1z5bn", "JBSWY3DPEHPK3PXQ7MZN2RTK", "aZkPqxQnmBvNrcTdwRjyLg7e"]
    names = ["ten-ways-to-build-a-website-in-2024", "images/2020/05/Summer12/thumbnail_3", "internationalization2024"]
    docs = spark.createDataFrame([(i, f"see {w} end") for i, w in enumerate(keys + names)], "doc_id long, text string")
    out = {r["doc_id"]: r["spans"] for r in secrets.secret_report(docs).collect()}
    assert out == {i: f"entropy:4:{4 + len(w)}" if w in keys else "" for i, w in enumerate(keys + names)}


def test_long_unbroken_strings_take_time_in_proportion(spark):
    random = np.random.default_rng(1)
    drawn = "".join(random.choice(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"), 1_000_000))
    texts = ["ab1-" * 250_000, drawn, "Abc" * 300_000 + "1", "0123456789" * 100_000, "AbcDef9_" * 100_000]
    begun = time.monotonic()
    out = secrets.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["spans"] for r in out} == {0: "", 1: "entropy:0:1000000", 2: "", 3: "hex:0:1000000", 4: ""}
    assert time.monotonic() - begun < 120


def test_masking_keeps_columns_named_like_spans(spark):
    docs = spark.createDataFrame([(1, SECRETS[0], "mine")], "doc_id long, text string, secret_spans string")
    assert secrets.mask_secrets(docs).collect() == [(1, 'x [secret]" y', "mine")]


def test_masking_leaves_other_text(spark):
    docs = spark.createDataFrame([(1, SECRETS[0]), (2, "plain"), (3, None)], "doc_id long, text string")
    assert {r[0]: r[1] for r in secrets.mask_secrets(docs).collect()} == {1: 'x [secret]" y', 2: "plain", 3: None}


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 5)), "abc"[i % 3] if i % 7 else None) for i in range(2000)]
    rows += [(9001, None, "a"), (9002, "w w", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mixed_documents(docs).toPandas()
    assert len(out) == len(rows) and (out.taken <= 3 * out["size"]).all()
    by = out.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("source_size", "first"))
    assert abs(by.target.sum() - out["size"].sum()) < 1e-6 and (by.target <= 3 * by["size"] + 1e-9).all()
    assert (abs(by.taken - by.target) <= 6).all()
    again = mixing.mixed_documents(docs.repartition(5)).toPandas()
    assert dict(zip(out.doc_id, out.taken)) == dict(zip(again.doc_id, again.taken))


def test_benchmark_items_are_found_whole_and_changed(spark):
    item, other = made_up(7, 30), made_up(8, 3)
    changed = [*item[:2], "zz", *item[3:]]
    texts = [" ".join([*made_up(9, 20), *item, *made_up(10, 20)]).upper(), " ".join(changed), " ".join(made_up(11, 90)), None, "",
             " ".join(["a", *other, "b"]), " ".join(item[:12])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "")], "item_id long, text string")
    found = {r["doc_id"]: r["item_ids"] for r in decontaminate.contamination_report(docs, items).collect()}
    assert found == {0: [1], 1: [1], 2: [], 3: [], 4: [], 5: [2], 6: []}


def test_leaks_match_a_search_of_all_windows(spark):
    """Items share instructions of several lengths; documents quote them whole, in part, changed, or without the instruction."""
    random = np.random.default_rng(12)
    instruction, items = made_up(50, 40), []
    for i in range(240):
        items.append([*instruction[:(0, 10, 20, 40)[i % 4]], *made_up(100 + i, int(random.integers(8, 45)))])
    docs = []
    for i, item in enumerate(items):
        own = (0, 10, 20, 40)[i % 4]
        changed = [w if random.random() > 0.02 else "zz" for w in item]
        cut = int(random.integers(0, max(1, len(item) // 4)))
        quote = [item, item[own:], changed, item[cut:], item[own:len(item) - cut // 2]][i % 5]
        docs.append([*made_up(1000 + i, 30), *quote, *made_up(2000 + i, 30), *instruction[:15]])
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in items]
    shared = {}
    for s in sets:
        for shingle in s:
            shared[shingle] = shared.get(shingle, 0) + 1

    def share(item, doc):
        length, best = len(items[item]), 0.0
        for at in range(max(1, len(doc) - length + 1)):
            held = {tuple(doc[k:k + 5]) for k in range(at, min(at + length, len(doc)) - 4)} & sets[item]
            best = max(best, sum(1 / shared[x] for x in held))
        return best / sum(1 / shared[x] for x in sets[item])

    expected = {i for i, doc in enumerate(docs) if share(i, doc) >= 0.8}
    found = decontaminate.contamination_report(
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")).collect()
    got = {r["doc_id"] for r in found if r["doc_id"] in r["item_ids"]}
    assert 120 < len(expected) < 240 and got <= expected and len(got) >= 0.99 * len(expected)
    assert all(r["item_ids"] in ([], [r["doc_id"]]) for r in found)


def test_a_text_that_repeats_an_item_is_searched_in_bounded_memory(spark):
    item = made_up(60, 30)
    docs = spark.createDataFrame([(1, " ".join([*item[:-3], "x"] * 20_000))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert decontaminate.contamination_report(docs, items).first()["item_ids"] == [7]


def test_hamming_index_finds_all_within_radius():
    random = np.random.default_rng(3)
    prints = random.integers(0, 1 << 63, 300, dtype=np.uint64)
    queries = prints[:50].copy()
    for k, _ in enumerate(queries):
        for bit in random.choice(64, k % 20, replace=False):
            queries[k] ^= np.uint64(1) << np.uint64(bit)
    a, b, _ = decontaminate.HammingIndex(prints, 18).near(queries)
    near = np.bitwise_count(queries[:, None] ^ prints[None, :]) <= 18
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*map(np.ndarray.tolist, np.nonzero(near))))


def test_grades_are_learned_in_order():
    random = np.random.default_rng(2)
    grades = random.integers(0, 3, 1500)
    features = [np.unique(np.append(random.integers(10, 400, 20), g)) for g in grades]
    model = quality.fit_grades(features[:1000], grades[:1000], 512)
    expected = model.tail([model.weights[f].sum() for f in features[1000:]]).sum(axis=1)
    assert (np.diff(model.thresholds) >= 0).all()
    assert (np.round(expected) == grades[1000:]).mean() > 0.95


def test_language_without_letters_is_unknown(spark):
    texts = ["der die und", "the and of", None, "", "123 !?", "und die der das"] * 30
    langs = ["de", "en", "de", None, "en", "de"] * 30
    docs = spark.createDataFrame([(i, t, s) for i, (t, s) in enumerate(zip(texts, langs))], "doc_id long, text string, lang string")
    out = {r["doc_id"]: r for r in language.document_languages(docs).collect()}
    assert [out[i]["lang_pred"] for i in range(6)] == ["de", "en", "und", "und", "und", "de"]
    assert all(0 <= r["score"] <= 1 for r in out.values())


def test_language_model_is_normalised():
    for n in (1, 2, 12, 400):
        model = lm.LogBilinear(np.arange(float(n), 0.0, -1.0))
        random = np.random.default_rng(n)
        model.train(random.integers(0, n, (3000, 3)), random.integers(0, n, 3000))
        before = np.tile(random.integers(0, n, (1, 3)), (n, 1))
        assert abs((10.0 ** model.log10(before, np.arange(n)).astype(float)).sum() - 1) < 1e-4


def _word_chains(n_docs, n_words, seed=3):
    """Made-up texts in which each word is followed by one of four others."""
    random = np.random.default_rng(seed)
    follow = random.integers(0, n_words, (n_words, 4))
    texts = []
    for _ in range(n_docs):
        at, words = random.integers(n_words), []
        for choice in random.integers(0, 4, 200):
            words.append(f"W{at}")
            at = follow[at, choice]
        texts.append("\t ".join(words))
    return texts


def test_language_model_against_brute_force(spark):
    texts = [*_word_chains(600, 800), None, "", " \n", "unseen Words only", "w1 " * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    out = lm.document_scores(docs).toPandas().set_index("doc_id").sort_index()
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    counts = Counter(w for words, out_of in zip(tokens, held) if not out_of for w in words)
    total = sum(counts.values())
    base = [sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words) for words in tokens]
    assert out.held_out.tolist() == held and out.n_tokens.tolist() == [len(w) for w in tokens]
    assert out.n_known.tolist() == [sum(counts[w] > 0 for w in words) for words in tokens]
    assert (out.train_tokens == total).all() and np.allclose(out.base_score, base, rtol=1e-9)
    chains = out[out.held_out & (out.index < 600)]
    assert (chains.score - chains.base_score).sum() / chains.n_tokens.sum() > 0.1


def test_language_model_of_no_documents(spark):
    assert lm.document_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_main_text_of_pages(spark):
    # Made-up pages with the parts that do not belong to an article.
    page = ('<html><body><nav><a>Home</a></nav><div class="ad">Buy</div><article><h1>A &amp; B</h1><p>One\n <b>two</b><br>three'
            '<p>Four</article><div id="comments"><p>Nice!</p></div><footer>&copy;</footer></body></html>')
    pages = spark.createDataFrame([(1, "https://A.example/x", page), (2, None, None), (3, "bad", "plain text")], "page_id long, url string, html string")
    out = {r["page_id"]: (r["text"], r["n_chars"]) for r in html.page_texts(pages).collect()}
    assert out == {1: ("A & B\n\nOne two three\n\nFour", 26), 2: ("", 0), 3: ("plain text", 10)}


BODY = "".join(f"<p>{w}</p>" for w in ["Some text of the article that is long enough.", "And some more of it."])
LINES = ["Some text of the article that is long enough.", "And some more of it."]


# Made-up pages whose layouts once hid part of the article.
@pytest.mark.parametrize("page, lines", [
    (f"<article><h1>Top</h1><section>{BODY}</section><section id=x>Two {BODY}</section><section class=b>{BODY * 2}</section></article>",
     ["Top", *LINES, "Two", *LINES, *LINES * 2]),
    (f"<main><section class=one>{BODY}</section><section class=two>{BODY}</section></main>", LINES * 2),
    (f"<article><h1>Top</h1><p>Lead</p><div class=body>{BODY}</div></article><div>Imprint and address</div>", ["Top", "Lead", *LINES]),
    (f'<article><svg-icon name="x"></svg-icon>{BODY}<svg viewBox="0"/><p>End</p></article>', [*LINES, "End"]),
    (f'<div class="layout has-sidebar"><div class="sidebar">Links</div>{BODY}</div>', LINES),
    (f'<article><h2 id="search-algorithms">Search</h2>{BODY}<section id="related-work">{BODY}</section></article>', ["Search", *LINES * 2]),
    ("<article><p>As <math><mi>a</mi><mo>=</mo><mi>b</mi></math> <svg><text>no</text></svg>holds.</p></article>", ["As a=b holds."]),
    (f'<div class="site-header">Name</div><main>{BODY}<ul class="comment-list"><li>Nice</ul></main><div class="sidebar_2">x</div>', LINES),
    (f"<body><div class=text>{BODY}</div><div class=more><a href=a>Another story to read now</a></div></body>", LINES),
])
def test_all_of_an_article_is_kept(page, lines):
    assert html.main_text(page) == "\n\n".join(lines)


def test_pages_of_a_host_agree_on_the_container(spark):
    # Made-up pages of one host: the short one alone would be read at its long list of hints.
    story = lambda text: f"<body><div class=story><p>{text}</p></div><div class=hints><p>{'Hint. ' * 9}<a>{'More hints. ' * 9}</a></p></div></body>"
    pages = [(i, "http://a.example/", story("A long story. " * 30), "x") for i in range(5)] + [(9, "http://a.example/9", story("Short."), "x")]
    out = html.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string, host string"))
    assert out.columns == ["page_id", "url", "html", "host", "text"]
    assert {r["page_id"]: r["text"] for r in out.collect()} == {**{i: ("A long story. " * 30).strip() for i in range(5)}, 9: "Short."}
    assert html.page_texts(out.limit(0)).count() == 0


@pytest.mark.parametrize("damaged", [None, 37])
def test_replicas_differ_only_where_damaged(spark, damaged):
    rows = [(i // 50, i, i, f"record {i}".encode()) for i in range(100)]
    schema = "file long, position long, record_id long, record binary"
    copy = [(f, p, i, b"Record" + r[6:] if i == damaged else r) for f, p, i, r in rows]
    out = warc.compare_replicas(spark.createDataFrame(rows, schema), spark.createDataFrame(copy, schema)).collect()
    assert [(r["record_id"], r["status"]) for r in out] == ([] if damaged is None else [(37, "changed")])
