"""The corpus operators against brute force, round trips and held-out documents.

All texts here are made up, those with personal data, secrets and repeated or
broken characters included.
"""

import html
import itertools
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cloudtally.llm import (decontamination, html_text, language_id, near_duplicates, packing, personal_data,
                            quality_classifier, quality_rules, queries, secret_scan, training_order)
from cloudtally.llm.tokens import WordTokens, vocabulary_file

ODD = [None, "", " \n\t ", "one", "é", "a b c d", "\U0001f600 x\x00y", "word " * 3000]


def _documents(spark, texts):
    """Documents with an extra column whose name some operators use themselves."""
    rows = [(i, text, "en" if i % 2 else None, f"s{i}") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, spans string")


def test_documents_of_one_template_never_meet(spark):
    """They share most of their shingles, but fewer than similar texts of their sizes do."""
    rng = random.Random(8)
    template = _prose(rng, 100)
    texts = [f"{template} {_prose(rng, 22)}" for _ in range(300)]
    sets = [near_duplicates.shingle_set(t) for t in texts]
    rows = [(i, len(s), s.tolist(), near_duplicates._parity(s).tolist()) for i, s in enumerate(sets)]
    frame = spark.createDataFrame(rows, "set_id long, n_shingles long, shingles array<long>, parity array<long>")
    members = frame.selectExpr("set_id", "n_shingles", "set_id AS component", "parity")
    tables = near_duplicates.StoredTables(spark)
    meet = lambda percent: near_duplicates._across(
        near_duplicates._rarest(members, frame.select("set_id", "shingles"), percent), members, percent, tables)
    assert meet(75).count() == 0
    assert meet(60).distinct().count() == 300 * 299 / 2


def test_mail_addresses_are_those_of_the_pattern():
    """Compared with the plain pattern on made-up strings; a long word before a bare @ takes no time."""
    rng = random.Random(12)
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(5000):
        text = "".join(rng.choices("ab@@.._- é", k=rng.randint(1, 25)))
        assert list(personal_data._emails(text)) == [m.span() for m in pattern.finditer(text)], text
    begin = time.process_time()
    assert not list(personal_data._emails("x" * 1_000_000 + "@ y"))
    assert time.process_time() - begin < 2


def test_ids_stay_exact_beside_null(spark):
    ids = [9007199254740993, None, 5]
    documents = spark.createDataFrame([(i, "a b c", None) for i in ids], "doc_id long, text string, lang string")
    benchmark = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    for found in (personal_data.find_personal_data(documents), quality_rules.quality_rules(documents),
                  quality_classifier.score_quality(documents, None), near_duplicates.near_duplicates(documents),
                  decontamination.benchmark_occurrences(documents, benchmark), packing.pack(documents)):
        assert {r["doc_id"] for r in found.collect()} == set(ids)


def _prose(rng, words, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


@pytest.mark.parametrize("exact, compared", [(False, 100), (False, 3), (True, 3)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, exact, compared):
    monkeypatch.setattr(near_duplicates, "MOST_COMPARED", compared)
    rng = random.Random(1)
    texts = list(ODD)
    for size in (6, 30, 70, 200, 500):
        base = _prose(rng, size).split()
        texts += [" ".join(base)] * 2
        for changes in (1, 2, 4, 8, 12, 20):
            words = list(base)
            for _ in range(changes):
                words[rng.randrange(size)] = rng.choice(["new", "other", "x"])
            texts.append(" ".join(words).upper())
    passage = _prose(rng, 60)  # quoted by many different documents
    texts += [f"{passage} {_prose(rng, 15 + i)}" for i in range(40)]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(_documents(spark, texts), exact=exact).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(_documents(spark, ["x"]).limit(0)).count() == 0


def test_benchmark_occurrences_match_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    items = [_prose(rng, n, "ab") for n in (3, 12, 25, 25)] + ["", None, "...", "One-off"]
    texts = [*ODD, "say ONE, off!", *(_prose(rng, 300, "ab") for _ in range(20))]
    texts += [f"before {item} after {item}" for item in items[:4]]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for name, item in enumerate(items):
        words = split(item)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(name))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {r["doc_id"]: r for r in decontamination.benchmark_occurrences(_documents(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for begin in range(len(words)):
            for window, owners in windows.items():
                if tuple(words[begin : begin + len(window)]) == window:
                    hit.update(range(begin, begin + len(window)))
                    names |= owners
        spans = found[i]["spans"]
        covered = {w for a, b in zip(spans[::2], spans[1::2]) for w in range(a, b)}
        assert (found[i]["n_words"], covered, found[i]["items"]) == (len(words), hit, sorted(names))
    clean = decontamination.remove_benchmark(_documents(spark, texts), benchmark)
    kept = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert kept[8] == "say !" and kept[0] is None and kept[len(ODD) - 1] == ODD[-1]
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 15)  # now several blocks, whose spans overlap in the texts
    assert len(list(decontamination._blocks(benchmark, 10))) > 2
    split_up = decontamination.remove_benchmark(_documents(spark, texts), benchmark)
    assert split_up.columns == clean.columns and {r["doc_id"]: r["text"] for r in split_up.collect()} == kept


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_training_slots_are_a_permutation(size):
    assert sorted(training_order.permute(np.arange(size), size, 5)) == list(range(size))


def test_training_order_round_trip(spark):
    texts = [*ODD, *(_prose(random.Random(i), 50 * i) for i in range(30))]
    ordered = training_order.training_order(_documents(spark, texts), length=64, per_shard=10).collect()
    tokens = WordTokens(vocabulary_file())
    want = np.sort(np.concatenate(list(tokens.documents(pa.array(texts)))))
    got = np.sort(np.concatenate([np.frombuffer(r["tokens"], "<u2")[: r["n_tokens"]] for r in ordered]))
    assert np.array_equal(want, got)
    assert sorted(r["slot"] for r in ordered) == list(range(len(ordered)))
    assert {r["slot"] // 10 == r["shard"] and len(r["tokens"]) for r in ordered} == {128}
    assert {d for r in ordered for d in r["doc_ids"]} == set(range(len(texts)))


def test_reading_resumes_at_a_slot(spark, scratch):
    texts = [_prose(random.Random(i), 40 * i) for i in range(30)]
    ordered = training_order.training_order(_documents(spark, texts), length=64, per_shard=10)
    training_order.write_shards(ordered, f"{scratch}/shards")
    whole = ordered.orderBy("slot").collect()
    rest = training_order.read_from(spark, f"{scratch}/shards", 25, per_shard=10)
    assert rest.orderBy("slot").collect() == whole[25:]
    opened = rest.select("shard", F.input_file_name().alias("file")).distinct().groupBy("shard").count().collect()
    assert min(r["shard"] for r in opened) == 2 and all(r["count"] == 1 for r in opened)


def test_ids_equal_those_of_whole_texts():
    texts = [*ODD, None, "", " \n", "a<|ENDOFTEXT|>b <|endoftext|>", "İstanbul É é.\tx y, z", "don't, 12.5,, ... K.,", "y" * 99 + "."]
    tokens = WordTokens(vocabulary_file())
    for _ in range(2):  # the second time from what is remembered
        for text, ids in zip(texts, tokens.documents(pa.array(texts)), strict=True):
            assert ids.tolist() == [*tokens.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert not list(tokens.documents(pa.array([], pa.string())))


def test_packing_keeps_every_token_once(spark):
    texts = [*ODD, *(_prose(random.Random(i), 40 * i) for i in range(60))]
    rows = packing.pack(_documents(spark, texts), window=512).toPandas()
    tokens = WordTokens(vocabulary_file())
    plain = tokens.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    for doc_id, pieces in rows.groupby("doc_id"):
        ids, at = np.array([*plain[doc_id].ids, 2], "<u4"), 0
        for piece in pieces.sort_values("start").itertuples():
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == packing.zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    assert rows["doc_id"].nunique() == len(texts)
    for _, pieces in rows.groupby("sequence_id"):
        ordered = pieces.sort_values("offset")
        length = ordered["length"].sum()
        assert list(ordered["offset"]) == [0, *ordered["length"].cumsum()[:-1]]
        assert length <= 512 and length & (length - 1) == 0


def test_personal_data(spark):
    text = "Ann.b@x.org, 10.0.0.1 300.1.1.1, 4111 1111 1111 1111 and +1 (017) 555-7713! é 5500000000000004"
    kinds = [text[s:e] for s, _, e in personal_data.pattern_spans(text)]
    assert kinds == ["Ann.b@x.org", "10.0.0.1", "4111 1111 1111 1111", "+1 (017) 555-7713", "5500000000000004"]
    texts = [*ODD, text] * 3
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(_documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert all(set(r["patterns"]) <= set(r["spans"]) for r in found.values())
    assert not found[0]["spans"] and len(found[8]["patterns"]) == 5
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(_documents(spark, texts)).collect()}
    assert masked[8].startswith("<email>, <ip> ") and masked[0] is None and masked[7] == ODD[7]


def test_secrets_are_scanned_once_for_each_blob(spark):
    texts = [*ODD, 'é API_key: "abcdef12" token=short', "AKIA" + "A1" * 8 + " " + "0f" * 12, "token=token:abcdef"]
    documents = _documents(spark, texts * 2)
    found = {r["doc_id"]: [tuple(x) for x in r["findings"]] for r in secret_scan.find_secrets(documents).collect()}
    assert found[8] == [(2, 0, 20)] and found[9] == [(0, 1, 20), (21, 2, 45)] and not found[10]
    assert all(found[i] == found[i + len(texts)] for i in range(len(texts)))
    versions = documents.selectExpr("doc_id AS version_id", "sha2(coalesce(text, ''), 256) AS blob", "coalesce(text, '') AS content")
    ledger = secret_scan.update_ledger(versions)
    assert ledger.count() == len(set(texts) - {None})
    assert secret_scan.update_ledger(versions, ledger).count() == 0
    assert secret_scan.update_ledger(versions, ledger, rule_version="2").count() == ledger.count()


def test_secrets_of_repeated_rows(spark):
    # Made-up keys for this test.
    twice, unnamed = 'x = 1; token="abcdef12" token=abcdef34', "see AKIA" + "B2" * 8
    documents = spark.createDataFrame([(1, twice)] * 3 + [(None, unnamed)] * 2, "doc_id long, text string")
    found = [(r["doc_id"], [tuple(x) for x in r["findings"]]) for r in secret_scan.find_secrets(documents).collect()]
    assert sorted(found, key=str) == [(1, [(7, 0, 22), (24, 0, 38)])] * 3 + [(None, [(4, 1, 24)])] * 2


def test_quality_rules(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choice("the of and to in that house river small old".split()) for _ in range(40)) + " " + _prose(rng, 260)
            for _ in range(30)]
    loud = re.sub(r" ", " ###$$$ ", good[0].upper())
    texts = [*ODD, *good, loud]
    documents = _documents(spark, texts)
    found = {r["doc_id"]: r for r in quality_rules.quality_rules(documents).collect()}
    assert all(found[8 + i]["kept"] for i in range(30)) and not found[38]["kept"] and not found[38]["base_failed"]
    assert found[7]["base_failed"] and found[7]["n_repeat_words"] == 3000 and found[0]["n_words"] == 0
    assert quality_rules.base_counts("a b\n\na b\n \na b c #") == (8, 8, 1, 1, 6)
    assert quality_rules.base_counts("a b c d a b c x")[4] == 6


def test_words_are_compared_only_where_the_language_has_a_reference(spark):
    rng = random.Random(7)
    text = lambda words: " ".join(rng.choices(words.split(), k=150))
    known = "the of and to in that house river small old with from they were this have water night under again"
    rare = "der von und zu am dass haus fluss klein alt mit aus sie waren dies haben wasser nacht unter wieder"
    rows = [(i, text(known), "en") for i in range(30)] + [(30, text(rare), None), (31, text(rare), "de"), (32, text(rare), "en")]
    found = {r["doc_id"]: r for r in quality_rules.quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i]["kept"] for i in range(32)) and not found[32]["kept"]
    assert found[30]["word_distance"] is None and found[31]["word_distance"] is None
    assert found[30]["class_distance"] is not None and found[31]["class_distance"] is not None


def test_words_of_short_texts_are_compared(spark):
    rng = random.Random(8)
    words = "the of and to in that house river small old with from they were this have water night under again".split()
    text = lambda: " ".join(rng.sample(words * 3, 60))
    rows = [(i, text(), "en") for i in range(60)] + [(60 + i, _prose(rng, 60, "abcdefghinorst"), "en") for i in range(5)]
    found = {r["doc_id"]: r for r in quality_rules.quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i]["kept"] == (i < 60) for i in range(65)) and not any(r["base_failed"] for r in found.values())
    assert all(found[i]["class_distance"] <= quality_rules.FURTHEST["classes"] for i in range(65))


def _two_languages(rng, n):
    return [(i, _prose(rng, rng.randint(20, 90), ("abcdeft", "uvwxyzt")[i % 2]), ("left", "right")[i % 2]) for i in range(n)]


def test_language_network_on_held_out_documents(spark):
    rows = _two_languages(random.Random(4), 240)
    known = spark.createDataFrame(rows[:160], "doc_id long, text string, lang string")
    network = language_id.fit(known)
    asked = [*(text for _, text, _ in rows[160:]), None, "", "12 34 !"]
    found = {r["doc_id"]: r for r in language_id.identify_languages(_documents(spark, asked), network).collect()}
    right = sum(found[i]["lang_pred"] == lang for i, (_, _, lang) in enumerate(rows[160:]))
    assert right >= 78
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (80, 81, 82))
    assert language_id.fit(known.limit(0)) is None


def test_recurrent_gradients_match_differences():
    rng = np.random.default_rng(0)
    reader, steps = language_id.RecurrentReader(rng, 3), rng.integers(0, 5, (6, 4)).astype(np.uint8)
    pull = rng.normal(size=(6, 4, 3)).astype(np.float32)
    trace = []
    reader.states(steps, trace)
    found = reader.gradients(trace, pull)
    for parameter, gradient in zip(reader.parameters(), found):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, values = parameter[at], []
        for move in (0.01, -0.01):
            parameter[at] = before + move
            values.append(float((reader.states(steps) * pull).sum()))
        parameter[at] = before
        assert abs((values[0] - values[1]) / 0.02 - gradient[at]) < 0.05 * abs(gradient[at]) + 0.01


def test_quality_network_on_held_out_documents(spark):
    rng = random.Random(5)
    texts = [_prose(rng, rng.randint(30, 200)) for _ in range(300)]
    texts = [re.sub(" ", "## ", t) if i % 2 else t for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    network = quality_classifier.fit(_documents(spark, texts), labels)
    found = {r["doc_id"]: r["predicted"] for r in quality_classifier.score_quality(_documents(spark, [*texts, *ODD]), network).collect()}
    assert sum(found[i] == 1 - i % 2 for i in range(200, 300)) >= 97
    assert len(found) == 308


def test_page_text(spark):
    rng = random.Random(6)
    article = lambda: [_prose(rng, rng.randint(15, 60)) + "." for _ in range(4)]
    wrap = lambda blocks, tag="article": (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/a>Home</a></li>"
        f"<li><a href=/b>News</a></li></ul></nav><div class=ad>Buy this</div><{tag}><h1>Head &amp; line</h1>"
        + "".join(f"<p>{b}" for b in blocks) + f"</{tag}><div id='comments'><p>I disagree, says a reader</p></div><footer>(c)</footer>")
    stories = [article() for _ in range(40)]
    rows = [(i, "u", wrap(s)) for i, s in enumerate(stories)] + [(40, None, wrap(stories[0], "div")), (41, "u", None), (42, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages, html_text.fit(pages)).collect()}
    assert all(found[i] == "\n".join(["Head & line", *s]) for i, s in enumerate(stories))
    assert set(stories[0]) <= set(found[40].split("\n")) and "Buy this" not in found[40]
    assert found[41] == found[42] == ""


@pytest.fixture(scope="module")
def page_trees(spark, data_root):
    return html_text.fit(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))


PROSE = "Some quite ordinary prose about boats, harbours and the weather at sea. " * 12


# Made-up pages; each has an article of the title T and the prose.
@pytest.mark.parametrize("page", [
    "<html><body class='has-sidebar'><nav><a>Home</a></nav><article><h1>T</h1><p>{}</article><footer>c</footer>",
    "<body><header>Site</header><main class='with-sidebar'><h1>T</h1><p>{}</main><aside>Other stories</aside>",
    "<body><div class=ad>Buy now</div><article class='post related-work'><h1>T</h1><p>{}</article>",
    "<body><form id=all><div class=menu><a>a</a></div><div id=content><h1>T</h1><p>{}</div><div class=footer>c</div></form>",
    "<body><header><a>Site</a></header><article><header><h1>T</h1></header><p>{}</article>",
    "<body><nav><a>Home</a></nav><h1>T</h1>{}<footer>c</footer>",
    "<body><div id=top><a>a</a> <a>b</a></div><div class=wrap><h1>T</h1><p>{}</div><div class=comments><p>I disagree.</div>",
    "<body><article><h1>T</h1><p>{0}</article><section class=comments><article class=comment><p>{0}</article></section>",
])
def test_articles_are_found_in_pages_of_many_forms(page_trees, page):
    text = PROSE.replace("boats", "<a href=/b>boats</a>").replace("quite", "<b>quite</b>")
    nodes = html_text.parse(page.format(text))
    kept = html_text.decide(nodes, page_trees.scores(html_text.describe(nodes)))
    assert html_text.blocks(nodes, kept) == ["T", PROSE.strip()]


@pytest.mark.parametrize("page", ["<b>" * 20000 + "</i>" * 20000, "<p><td>" + "<b>" * 20000 + "<hr>" * 20000, "<div class=sidebar>" * 20000])
def test_long_pages_are_read_in_proportion(page):
    begin = time.process_time()
    html_text.describe(html_text.parse(page))
    assert time.process_time() - begin < 5  # minutes, if every end tag looked through all open elements


def test_page_query_gives_the_text_of_the_article(spark, data_root):
    folder = f"{data_root}/odd"
    found = {r["page_id"]: r for r in queries.page_texts(spark, folder).collect()}
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    assert found.keys() == {p["page_id"] for p in pages}
    for page in pages:
        article = re.search("<article>(.*?)</article>", page["html"] or "", re.S)
        plain = re.sub("<br>", " ", article[1]) if article else ""
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", "", part)).split()) for part in re.split(r"</?(?:p|h1)>", plain)]
        text = "\n".join(filter(None, lines))
        assert (found[page["page_id"]]["text"], found[page["page_id"]]["n_chars"]) == (text, len(text))


def test_pipeline_keeps_texts_without_known_languages(spark):
    documents = spark.createDataFrame([(i, text, None) for i, text in enumerate([*ODD, "12 34 !"])], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, documents, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6, 7]


def test_pipeline_drops_texts_in_neither_of_two_languages(spark):
    rng = random.Random(9)
    rows = _two_languages(rng, 160)
    halves = [_prose(rng, 60, "abcdef") for _ in range(5)]
    mixed = [(160 + i, f"{half} {half.translate(str.maketrans('abcdef', 'uvwxyz'))}", None) for i, half in enumerate(halves)]
    documents = spark.createDataFrame(rows + mixed, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, documents, "").collect()}
    assert len(kept & set(range(160))) >= 156 and not kept & set(range(160, 165))


def test_pipeline_keeps_one_row_of_each_group(spark):
    rng = random.Random(10)
    one, other, last = (_prose(rng, 50) for _ in range(3))
    rows = [(1, one, "a"), (1, one, "b"), (2, one, "c"), (3, other, "d"), (2, last, "e"), (1, last, "f"), (None, None, "g"), (None, None, "h")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents, "")
    assert kept.columns == documents.columns
    names = "".join(sorted(r["row"] for r in kept.collect()))
    assert names in ("adfgh", "bdfgh")
