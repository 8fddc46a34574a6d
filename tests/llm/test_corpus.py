"""The corpus operators on small rows made up here, against brute force, exact
round trips and planted cases, with odd rows: nulls, empty and very long texts,
repeats and columns whose names clash."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dimforge.llm import (common, components, embeddings, extraction, fingerprints, mixing, near_duplicates, packing,
                          personal_data, quality, sequence_tagger, sharding, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key int, node string"


def words(n, seed, size=400):
    rnd = random.Random(seed)
    return " ".join(f"w{rnd.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = words(60, 1, 10_000)
    near = base.split()
    near[-1] = "changed"
    out = [base, base.upper(), " ".join(near), words(60, 2, 10_000), None, "", " \n ", "two words", "Two  words",
           words(9_000, 3), "one"]
    return out + [words(30 + i, 10 + i) for i in range(30)] + [base]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", len(t or ""), 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_large_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield batch.assign(id=len(batch))

    usual = spark.conf.get(common.BATCH_ROWS)
    got = common.written(spark.range(0, 250, 1, 1).mapInPandas(sizes, "id long"), "batches", 100)
    assert sorted({r.id for r in got.collect()}) == [50, 100] and spark.conf.get(common.BATCH_ROWS) == usual


def test_freed_memory_goes_back_before_the_next_task():
    def held():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    common.release_memory()
    before = held()
    texts = [np.ones(100_000, np.uint8) for _ in range(3000)]
    last = np.ones(100_000, np.uint8)       # stands behind them, so that the allocator keeps their memory
    del texts
    kept = held() - before
    batches = list(common.small_batches(iter([pd.DataFrame({"id": range(2500)}), pd.DataFrame({"id": []})])))
    assert last.all() and kept > 200 and held() - before < 50
    assert [len(b) for b in batches] == [1000, 1000, 500] and pd.concat(batches)["id"].tolist() == list(range(2500))


def test_pieces_of_text_do_not_depend_on_batches(monkeypatch):
    monkeypatch.setattr(quality, "PIECE_CHARS", 25)
    rows = pd.DataFrame({"text": ["a" * 10, None, "b" * 20, "", "c" * 5, "d" * 40, "e"], "doc_id": range(7)})
    found = [[(r["doc_id"].tolist(), text, sizes.tolist()) for r, text, sizes in quality._pieces(iter(batches))]
             for batches in ([rows], [rows[:1], rows[1:5], rows[5:5], rows[5:]])]
    assert found[0] == found[1] and [f[0] for f in found[0]] == [[0, 1, 2], [3, 4, 5], [6]]


def test_repeated_passages_do_not_depend_on_blocks(monkeypatch):
    texts = ["", words(40, 1) + words(40, 1), "a" * 50, "one", words(200, 2, 5), ""]
    sizes = np.array([len(t) for t in texts])
    stream = quality.Stream(quality.START + quality.START.join(texts), sizes)
    whole = stream.repeats()
    assert len(list(stream.blocks())) == 1 and whole[2] > 20 and whole[3] == 0
    monkeypatch.setattr(quality, "BLOCK_CHARS", 64)
    assert len(list(stream.blocks())) > 3 and stream.repeats().tolist() == whole.tolist()


def test_near_duplicate_groups_equal_brute_force(spark, texts, docs, nothing):
    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    rnd, more = random.Random(4), []
    start = words(120, 99, 10_000).split()
    for _ in range(40):     # copies with own edits: some pairs are linked only through others
        copy = list(start)
        for at in rnd.sample(range(120), rnd.randrange(1, 7)):
            copy[at] = f"e{rnd.randrange(10**6)}"
        more.append(" ".join(copy))
    everything = dict(enumerate([*texts, *more]))
    sets = {i: shingles(t) for i, t in everything.items()}
    group = {i: i for i in everything}
    changed = True
    while changed:
        changed = False
        for a in everything:
            for b in range(a):
                x, y = sets[a], sets[b]
                if x and y and group[a] != group[b] and 100 * len(x & y) >= 75 * len(x | y):
                    low, high = sorted((group[a], group[b]))
                    group = {k: low if v == high else v for k, v in group.items()}
                    changed = True
    extra = spark.createDataFrame([(i, everything[i], "en", "s", 0, 1, "x") for i in range(len(texts), len(everything))],
                                  SCHEMA)
    got = by_id(near_duplicates.near_duplicate_groups(docs.union(extra)))
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i in range(len(texts)) if group[i] == i)
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_components_of_a_long_chain_and_loops(spark):
    edges = spark.range(300).selectExpr("id + 1 as a", "id as b").union(
        spark.createDataFrame([(900, 900), (None, 3), (700, 600), (600, 700)], "a long, b long"))
    got = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(301)}, 600: 600, 700: 600}


def test_fingerprints_estimate_weighted_similarity(texts, docs, nothing):
    rows = by_id(fingerprints.document_fingerprints(docs))
    full = [t or "" for t in texts]
    errors = []
    for i, text in enumerate(full):
        following, quarter = full[(i + 1) % len(full)], len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()

        def bag(t):
            w = t.split()
            return Counter(tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))) if w else Counter()
        x, y = bag(text), bag(edited)
        errors.append(rows[i]["near_edited"] - (sum((x & y).values()) / sum((x | y).values()) if x or y else 1.0))
    assert abs(np.mean(errors)) < 0.04 and np.abs(errors).max() < 0.3
    assert rows[0]["fingerprint"] == rows[len(full) - 1]["fingerprint"]     # the same text
    assert rows[4]["fingerprint"] == rows[5]["fingerprint"] == "" and rows[4]["near_next"] == 1.0
    assert fingerprints.document_fingerprints(nothing).count() == 0


def test_personal_data_rules_and_tagger(docs, nothing):
    text = ("Mail jo.do@host.example or ann (at) host.org, call +1 (202) 555-0143 or 202-555-0143, "
            "card 4111 1111 1111 1111, not 4111 1111 1111 1112; from 10.0.0.255, not 10.0.0.256.")
    base, spans = personal_data.all_spans([text], personal_data.trained_tagger())[0]
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in base] == [
        ("email", "jo.do@host.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (202) 555-0143")]
    assert set(base) <= set(spans)
    assert personal_data.redact("é a@b.cd!", [(0, 2, 8)]) == "é [EMAIL]!"
    assert personal_data.rule_spans("9" * 200_000 + "a" * 200_000 + "@") == []
    assert {r["spans"] for r in personal_data.personal_data(docs).collect()} == {""}
    assert personal_data.redacted_documents(docs).collect() == docs.collect()
    assert personal_data.personal_data(nothing).count() == 0


def test_tagger_gradients_and_held_out_windows():
    model = sequence_tagger.new_model(98, personal_data.TAGS)
    windows, tags = (x[:, 20:30] for x in personal_data.labelled_windows(5))
    _, slopes = sequence_tagger.gradients(model, windows, tags)
    for name, values in model.items():
        at = (int(windows[0, 3]), 2) if name == "embed" else tuple(n // 2 for n in values.shape)
        around = []
        for step in (1e-5, -2e-5):
            values[at] += step
            around.append(sequence_tagger.gradients(model, windows, tags)[0])
        values[at] += 1e-5
        assert (around[0] - around[1]) / 2e-5 == pytest.approx(slopes[name][at], abs=1e-5)
    windows, tags = personal_data.labelled_windows(400, seed=99)
    assert (sequence_tagger.decode(personal_data.trained_tagger(), windows) == tags).mean() > 0.98


def test_shards_are_even_and_stable(docs, nothing):
    names = [f"s{i}" for i in range(40)]
    table = sharding.lookup_table(names, 4099)
    assert set(Counter(table).values()) <= {102, 103}
    fewer = sharding.lookup_table(names[:-1], 4099)
    assert np.mean([a != b for a, b in zip(table, fewer)]) < 0.2
    got = sharding.assign_shards(docs, names, slots=4099).collect()
    assert len(got) == docs.count() and all(r["shard"] == names[table[r["slot"]]] for r in got)
    assert sharding.assign_shards(nothing, names).count() == 0


def test_raking_meets_targets_where_there_are_tokens(spark, docs, nothing):
    cells = spark.createDataFrame([(s, g, t, 1000 * (1 + 5 * (s == "a")) * (1 + (g == "en"))) for s in "abc"
                                   for g in ("en", "fr") for t in ("x", "y")], "source string, lang string, topic string, tokens long")
    got = mixing.raked_cells(cells, share=0.4).toPandas()
    assert (got.weight <= got.tokens + 1e-6).all()
    for c in mixing.COLUMNS:
        target = got.groupby(c).tokens.sum() ** mixing.POWERS[c]
        assert (got.groupby(c).weight.sum() / got.weight.sum()).to_numpy() == pytest.approx(
            (target / target.sum()).to_numpy(), rel=0.01)
    decided = mixing.sampling_decisions(docs)
    assert decided.count() == docs.count()
    sampled = mixing.sampled_documents(docs)
    assert sampled.columns == docs.columns and sampled.count() == decided.where("sampled").count()
    assert mixing.sampling_decisions(nothing).count() == 0


def test_packing_keeps_every_token_once(texts, docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    whole = packing.Tokenizer.from_file(path)
    want = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    sequences = packing.packed_sequences(docs, path, 256).collect()
    found = []
    for r in sequences:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["n_tokens"] <= 256
        found += ids
    assert Counter(found) == Counter(x for ids in want.values() for x in ids)
    placed = packing.packed_pieces(packing.written(packing.token_pieces(docs, path, 256), "test"), 256).collect()
    back = {i: b"" for i in want}
    for r in sorted(placed, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(back[r["doc_id"]]) // 4
        back[r["doc_id"]] += r["ids"]
    assert {i: np.frombuffer(b, "<u4").tolist() for i, b in back.items()} == want
    ends = {}
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert packing.packed_sequences(nothing, path).count() == 0


def test_runs_of_letters_are_encoded_once(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    whole, runs = packing._tokenizer(path), []
    rnd = random.Random(4)    # made-up words, with letters that change when composed or lower-cased
    text = " ".join("".join(rnd.choices("aAzZéÉßÿÆþÐ÷×'.,%$<|>09\t\u0301\u030Cªµº\u0130\u212A", k=rnd.randint(1, 7)))
                    for _ in range(20_000)) + " it's <|endoftext|>"
    assert packing.WordEncoder(path).encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
    model = SimpleNamespace(tokenize=lambda run: runs.append(run) or whole.model.tokenize(run))
    monkeypatch.setattr(packing, "_tokenizer", lambda _: SimpleNamespace(model=model, pre_tokenizer=whole.pre_tokenizer))
    packing.WordEncoder(path).encode("Grün, grün GRÜN! grün! Grün")
    assert len(runs) == 3


def test_packing_plan_is_close_to_the_lower_bound():
    rnd = random.Random(2)
    histogram = Counter(min(2048, int(rnd.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    plan = packing.packing_plan(histogram)
    assert {k: int(g["count"].sum()) for k, g in plan.groupby("length")} == dict(histogram)
    assert (plan["sequence"] + plan["count"]).max() < 1.01 * sum(k * n for k, n in histogram.items()) / 2048 + 2


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 16))
    points[100:160] = points[0] + rng.normal(size=(60, 16)) * rng.uniform(0.1, 0.5, (60, 1))
    points[160:180] = points[1]
    rows = [(i, p.tolist(), 7) for i, p in enumerate(points)] + [
        (900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [], 1)]
    got = by_id(embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int")), "vec_id")
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    assert [got[i]["n_links"] for i in range(300)] == (near.sum(axis=1) - 1).tolist()
    reach = np.arange(300)
    for _ in range(300):
        reach = np.array([reach[near[i]].min() for i in range(300)])
    assert [got[i]["component_id"] for i in range(300)] == reach.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 905))


def test_page_text_is_the_article():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
      <div class="top-menu"><a href=/>Home</a></div><nav><li><a href="/">One</a></nav><!-- <p>no</p> -->
      <article><h1>A  title &amp; more</h1><p>The <b>first part</b> of the text
      is here, and it is as long as a line of an article has to be for that.<p>Short.<br>
      <div class="share">Share this</div></article>
      <section id="comments"><p>This is what a reader thinks of the article, and it is of some length.</p></section>
      <footer>&copy; us"""
    assert extraction.main_text(page) == ("A title & more\nThe first part of the text is here, and it is as long as "
                                          "a line of an article has to be for that.\nShort.")
    assert extraction.main_text(None) == extraction.main_text("") == extraction.main_text("<nav>x</nav>") == ""
    plain = ("<div><a href='/'>Menu</a></div><h2>Heading</h2><p>It was in the year of the flood that they came to the "
             "town by the sea.</p><p>Yes.</p><p>And the people of the town had for them all that was in their houses."
             "</p><div><a href='/'>Next</a></div>")
    assert extraction.main_text(plain).split("\n")[::2] == ["Heading", "Yes."]
    assert len(extraction.main_text(plain).split("\n")) == 4


def test_toxicity_on_held_out_documents(spark, nothing):
    rnd, rows, labels = random.Random(3), [], []
    for i in range(1500):
        toxic = i % 8 == 0
        text = words(40, i) + (f" {rnd.choice(['vilea', 'vileb', 'grimo'])} " + words(5, -i) if toxic else "")
        rows.append((i, text))
        if i % 2 == 0:
            labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    table = spark.createDataFrame([*labels, (3, None)], "doc_id long, toxic int")
    got = by_id(toxicity.toxicity_scores(docs, *toxicity.train(docs, table)))
    held = [i for i in range(1500) if got[i]["held_out"]]
    assert np.mean([got[i]["predicted"] == int(i % 8 == 0) for i in held]) > 0.97
    assert got[5000]["score"] == got[5001]["score"] < 0.5
    none = by_id(toxicity.toxicity_scores(docs, *toxicity.train(docs, table.where("toxic = 0"))))
    assert {r["predicted"] for r in none.values()} == {0}
    assert toxicity.toxicity_scores(nothing, {}, 0.0).count() == 0


def test_language_model_and_filter(spark, nothing):
    # after any start, the chances of all known characters and an unknown one add up to 1
    texts = [words(40, i, 30) for i in range(20)]
    model = quality.Model(spark.createDataFrame([(t,) for t in texts], "text string"))
    characters = [*sorted({"0" if c.isdigit() else c for t in texts for c in t}), "\n", "?"]
    for start in ("", "w1 w2", "w3 never", "never never", "сад"):
        ends = spark.createDataFrame([(i, "en", start + c, False) for i, c in enumerate(characters)]
                                     + [(99, "en", start, False)],
                                     "doc_id long, lang string, text string, trusted boolean")
        nats = {i: r["nats"] * r["n_chars"] for i, r in by_id(quality.perplexities(ends, model)).items()}
        total = sum(np.exp(nats[99] - nats[i]) for i, c in enumerate(characters) if c != "\n")
        assert total == pytest.approx(1, abs=1e-3)
    good = [(i, words(80, i), "en") for i in range(200)]
    bad = [(500, "#%&$ " * 60, "en"), (501, "ZQX!! " * 60, "xx")]
    odd = [(600, None, None), (601, "", "en")]
    docs = spark.createDataFrame([*good, *bad, *odd], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 200, 2)] + [(500, 0)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.accepted_documents(docs, labels).collect()}
    assert not kept & {500, 501} and {600, 601} <= kept and len(kept) >= 198
    assert quality.accepted_documents(docs, labels.where(F.lit(False))).count() == docs.count()
    assert quality.accepted_documents(nothing, labels).count() == 0
    # a poor row without an id goes, a clean one stays, and so do columns of any name
    nameless = docs.withColumn("doc_id", F.when(F.col("doc_id") < 500, F.col("doc_id"))).withColumn("trusted", F.lit(7))
    kept = quality.accepted_documents(nameless, labels)
    assert kept.columns == nameless.columns
    assert sorted(r["text"] or "" for r in kept.where("doc_id is null").collect()) == ["", ""]


def test_chances_equal_those_counted_one_by_one(spark):
    def counted(texts, text):
        """Mean negative log chance by plain dictionaries of n-grams."""
        size, start = quality.ORDER, "\n" * (quality.ORDER - 1)
        levels = [Counter((start + t)[i:i + size] for t in texts for i in range(len(t)))]
        for _ in range(size - 1):
            levels.insert(0, Counter(g[1:] for g in levels[0]))
        taken = [quality.discounts(Counter(level.values())) for level in levels]

        def chance(gram):
            level, off = levels[len(gram) - 1], taken[len(gram) - 1]
            after = {g: n for g, n in level.items() if g[:-1] == gram[:-1]}
            lower = chance(gram[1:]) if len(gram) > 1 else 1 / (len(level) + 1)
            if not after:
                return lower
            n = level.get(gram, 0)
            return (n - off[min(n, 3)] + sum(off[min(c, 3)] for c in after.values()) * lower) / sum(after.values())

        whole = start + text
        return -np.mean([np.log(chance(whole[i:i + size])) for i in range(len(text))])

    known = ["the old man and the sea", "the sea and the old town", "он и она, и дом", "a", ""]
    asked = ["the old sea", "он и the дом", "zzz", "and then\nthe town"]
    model = quality.Model(spark.createDataFrame([(t,) for t in known], "text string"))
    rows = spark.createDataFrame([(i, "en", t, False) for i, t in enumerate(asked)],
                                 "doc_id long, lang string, text string, trusted boolean")
    got = by_id(quality.perplexities(rows, model))
    for i, text in enumerate(asked):
        assert got[i]["nats"] == pytest.approx(counted(known, text), abs=1e-9), text


def test_language_model_knows_word_order_and_all_scripts(spark):
    def text(seed, letters):
        rnd = random.Random(seed)
        return " ".join(f"{letters[rnd.randrange(8)]} {letters[8]} {letters[9]}" for _ in range(30))

    latin, cyrillic = "the of and was his one men sea old it".split(), "и на он она мы вы кот дом был сад".split()
    good = [(i, text(i, (latin, cyrillic)[i % 2]), ("en", "ru")[i % 2]) for i in range(200)]
    # made-up poor texts: one common word again and again, and known letters in no known word
    bad = [(500, "it " * 90, "en"), (501, "old it " * 45, "en"), (502, "сад " * 90, "ru"), (503, "дасы лыбн " * 45, "ru")]
    docs = spark.createDataFrame([*good, *bad], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.accepted_documents(docs, labels).collect()}
    assert not kept & {500, 501, 502, 503} and len(kept) >= 198


def test_languages_with_few_trusted_documents_keep_clean_ones(spark):
    rnd = random.Random(8)
    sizes = [rnd.choice((20, 60, 200, 400)) for _ in range(260)]    # small and large vocabularies
    docs = spark.createDataFrame([(i, words(80, i, size), "en" if i < 200 else None if i < 230 else "fr")
                                  for i, size in enumerate(sizes)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in [*range(150), 200, *range(230, 235)]], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.accepted_documents(docs, labels).collect()}
    assert len(kept & set(range(200, 230))) >= 29 and len(kept & set(range(230, 260))) >= 29


def test_one_row_is_kept_of_repeated_and_missing_ids(spark):
    one, two, three = (words(50, i, 10_000) for i in range(3))
    rows = [(1, one, "a"), (1, one, "a"), (2, two, "b"), (None, two, "c"), (None, three, "d"), (None, three, "e"),
            (3, one, "f"), (4, None, "g"), (None, None, "h"), (None, "", "i")]
    got = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, node string"))
    assert got.columns == ["doc_id", "text", "node"]
    kept = sorted((r["node"] for r in got.collect()))
    assert kept in (["a", "b", x, "g", "h", "i"] for x in "de")


def test_page_text_after_elements_without_end_tags():
    line = "It was in the year of the flood that they came to the town by the sea."
    for start in ("<html><head><title>T</title><meta charset=utf-8><body>", "<head><title>T</title>",
                  "<head><script>var a = '<p>';</script><style>p {}</style><body>", "<head/><body>",
                  "<body><svg viewBox='0 0 1 1'/>", "<body><svg><path d='M0'/>", "<body><math/>",
                  "<body><iframe src=/a></iframe><video src=/b>", "<body><svg a='>'/><canvas>",
                  "<head><noscript><link href=/a></noscript><title>T</title></head>"):
        assert extraction.main_text(f"{start}<p>{line}</p>") == line, start
    assert extraction.main_text(f"<p>{line}</p><script>{line}") == line
    assert extraction.main_text(f"<p>{line}</p><svg><text>{line}</text></svg><p>{line}</p>") == f"{line}\n{line}"


def test_tagger_finds_national_phones_and_short_cards():
    # made-up numbers; the cards are the usual ones for trying out payments
    model, rnd = personal_data.trained_tagger(), random.Random(12)

    def digits(form):
        return "".join(str(rnd.randrange(10)) if c == "#" else c for c in form)

    def found(inner):
        texts = [f"der Text nennt {x} und sagt mehr dazu" for x in inner]
        return [[(personal_data.KINDS[k], t[a:b]) for k, a, b in spans]
                for t, (_, spans) in zip(texts, personal_data.all_spans(texts, model))]

    phones = [digits(f) for f in ("030 #######", "01 ## ## ## ##", "0171/#######", "(089) ######", "6## ### ###",
                                  "91 ### ## ##") for _ in range(20)]
    cards = ["378282246310005", "3782 822463 10005", "30569309025904", "4222222222222"] * 5
    others = [digits(f) for f in ("2#.0#.20##", "20##-0#-1#", "17###########", "##,###.##", "v#.##.#", "#### ####",
                                  "0#.0#.20##", "############", "378282246310006") for _ in range(20)]
    hits = sum(got == [("phone", x)] for got, x in zip(found(phones), phones))
    hits += sum(got == [("card", x)] for got, x in zip(found(cards), cards))
    wrong = sum(map(len, found(others)))
    assert hits >= 0.9 * len(phones + cards) and wrong <= 0.02 * len(others)
