"""The corpus queries on whole tables against plain Python, digests and counts included."""

import collections
import hashlib
import re
import zlib

import pytest

import corpus_pipeline
from cloudtally.llm import queries
from cloudtally.llm.tokens import WordTokens, vocabulary_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in rows}


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory):
    """The same tables without rows."""
    made = tmp_path_factory.mktemp("empty")
    for name in ("documents", "benchmark", "labels", "pages", "embeddings"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{made}/{name}.parquet")
    return str(made)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _digest(spans, kinds):
    """Spans as text by start, then kind, and the digest of that."""
    text = ",".join(f"{kind}:{start}:{end}" for start, kind, end in sorted(spans, key=lambda s: (s[0], kinds.index(s[1]))))
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_counts(spark, folder, texts):
    for row in queries.document_quality_rules(spark, folder).collect():
        text = texts[row["doc_id"]]
        words = WORD.findall(text)
        windows = collections.defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i : i + 3])].append(i)
        repeated = {j for places in windows.values() if len(places) > 1 for i in places for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])


def _luhn(digits):
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def test_personal_data_counts_and_digest(spark, folder, texts):
    digits = lambda text: re.sub("[^0-9]", "", text)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = queries.document_personal_data(spark, folder).collect()
    assert {r["doc_id"] for r in found} == texts.keys()
    for row in found:
        spans = [(m.start(), kind, m.end()) for kind, (pattern, holds) in kinds.items()
                 for m in re.finditer(pattern, texts[row["doc_id"]]) if holds(m[0])]
        counts = collections.Counter(kind for _, kind, _ in spans)
        assert [row[f"n_{kind}"] for kind in kinds] == [counts[kind] for kind in kinds]
        assert row["base_sha256"] == _digest(spans, list(kinds))
        assert {f"{k}:{s}:{e}" for s, k, e in spans} <= set(row["spans"].split(","))


def test_secret_counts_and_digest(spark, folder, texts):
    name = "|".join(("password", "passwd", "secret", "token", "api_?key"))
    kinds = {
        "assign": (rf"(?i:({name}))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    found = queries.document_secrets(spark, folder).collect()
    assert {r["doc_id"] for r in found} == texts.keys()
    for row in found:
        spans = [(m.start(), kind, m.end()) for kind, (pattern, holds) in kinds.items()
                 for m in re.finditer(pattern, texts[row["doc_id"]]) if holds(m)]
        counts = collections.Counter(kind for _, kind, _ in spans)
        assert [row[f"n_{kind}"] for kind in kinds] == [counts[kind] for kind in kinds]
        assert row["base_sha256"] == _digest(spans, list(kinds))


def test_benchmark_overlap(spark, folder, texts):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text or ""))
    windows = collections.defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = split(item["text"])
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item["item_id"]))
    sizes = {len(w) for w in windows}
    for row in queries.document_benchmark_overlap(spark, folder).collect():
        words, hit, items = split(texts[row["doc_id"]]), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= owners
        assert (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) == (len(words), len(hit), len(items), bool(hit))
        assert row["items_sha256"] == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()


def test_near_duplicate_groups(spark, folder, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall(_lower(text))
        sets[doc_id] = frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()
    holders, group = collections.defaultdict(list), {d: d for d in sets}
    for doc_id in sorted(sets):
        common = collections.Counter(other for shingle in sets[doc_id] for other in holders[shingle])
        for other, n in common.items():
            if 100 * n >= 75 * (len(sets[doc_id]) + len(sets[other]) - n) and group[doc_id] != group[other]:
                low, high = sorted((group[doc_id], group[other]))
                group = {d: low if g == high else g for d, g in group.items()}
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    found = queries.document_near_duplicates(spark, folder).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        d: (len(s), group[d], group[d] == d) for d, s in sets.items()}


def test_packed_pieces_cover_every_document(spark, folder, texts):
    rows = queries.document_packing(spark, folder).toPandas()
    tokenizer = WordTokens(vocabulary_file()).tokenizer
    assert set(rows["doc_id"]) == texts.keys()
    for doc_id, pieces in rows.groupby("doc_id"):
        ids, at = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2], 0
        for piece in pieces.sort_values("start").itertuples():
            part = b"".join(i.to_bytes(4, "little") for i in ids[at : at + piece.length])
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += piece.length
        assert at == len(ids)
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() <= 4096


@pytest.mark.parametrize("query", ["document_languages", "document_quality_scores"])
def test_scores_of_held_out_documents(spark, folder, texts, query):
    found = getattr(queries, query)(spark, folder).collect()
    assert {r["doc_id"] for r in found} == texts.keys()
    for row in found:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0) and 0 <= row["score"] <= 1
        if query == "document_languages":
            assert (row["lang_pred"] == "und") == (not any(map(str.isalpha, texts[row["doc_id"]])))
        else:
            assert row["predicted"] == (row["score"] >= 0.3)


@pytest.mark.parametrize("query", [
    "document_quality_rules", "document_near_duplicates", "document_training_order", "document_languages",
    "document_personal_data", "document_benchmark_overlap", "document_packing", "document_secrets", "page_texts",
    "document_quality_scores", "whitened_embeddings", "benchmark_search", "document_fingerprints"])
def test_empty_tables_give_no_rows(spark, empty, query):
    assert getattr(queries, query)(spark, empty).count() == 0


def test_pipeline_packs_one_clean_document_of_each_group(spark, folder, texts, monkeypatch):
    given = {}

    def noting(name, stage):
        def run(spark, docs, folder):
            given[name] = docs
            return stage(spark, docs, folder)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noting(*stage) for stage in corpus_pipeline.STAGES])
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    read = {name: {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()} for name, docs in given.items()}
    assert read["language"].keys() == texts.keys()
    assert read["near duplicates"].keys() < read["language"].keys()  # texts without letters are gone
    assert read["benchmark"].keys() < read["near duplicates"].keys()  # and copies
    assert read["benchmark"].keys() == read["personal data"].keys() == read["packing"].keys() == set(pieces["doc_id"])
    assert not any(re.search(r"[a-z]@[a-z]+\.[a-z]", text or "") for text in read["packing"].values())
    assert all(docs.columns == given["language"].columns for docs in given.values())
    assert pieces["length"].sum() == pieces.drop_duplicates("doc_id")["doc_tokens"].sum()
