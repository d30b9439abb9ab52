"""Operators on whole document tables, against brute-force versions. The tables
are made up for the tests and hold nulls, empty and long texts, repeated rows
and extra columns whose names clash with the operators' own."""

import hashlib
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from marketfold.llm import benchmark_leaks, exact_duplicates, license_scan, line_duplicates
from marketfold.llm import near_duplicates, packing, quality, repeated_passages, token_counts

EXTRA = "component long, kept string, set_key string, bucket int, score string, label string, block string"


def _prose(rng, n):
    return " ".join(rng.choice("lorem ipsum dolor sit amet elit sed do tempor magna quis nisi".split()) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = _prose(rng, 300)
    near = base.split()
    near[150] = "changed"
    shared = _prose(rng, 20)
    return {
        1: base,
        2: base.upper(),
        3: " ".join(near),
        4: None,
        5: "",
        6: " \n ",
        7: "Ünïcode ß İ 漢字 text",
        8: f"{_prose(rng, 30)}\n{shared}\n{_prose(rng, 30)}",
        9: f"{_prose(rng, 40)}\n{shared}\nReleased under the MIT License.",
        10: "one two",
        11: "ONE two",
        12: _prose(rng, 20_000),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "x", None, 1, "y", None, "z") for i, t in texts.items()]
    rows += [(None, texts[1], *rows[0][2:]), (None, None, *rows[0][2:])]
    return spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}").repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], f"doc_id long, text string, {EXTRA}")


def _lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def test_exact_duplicates(docs, none, texts):
    rows = {r.doc_id: r for r in exact_duplicates.exact_duplicates(docs).collect() if r.doc_id is not None}
    for i, text in texts.items():
        same = [j for j, other in texts.items() if _lower(other) == _lower(text)]
        assert rows[i].keep_id == max(same) and rows[i].kept == (i == max(same))
        assert rows[i].text_sha256 == hashlib.sha256(_lower(text).encode()).hexdigest()
    left = exact_duplicates.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {2, 3, 5, 6, 7, 8, 9, 11, 12, None}
    assert exact_duplicates.exact_duplicates(none).count() == 0


def test_near_duplicates(docs, none, texts):
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect() if r.doc_id is not None}
    groups = {i: rows[i].component_id for i in texts}
    assert groups == {**{i: i for i in texts}, 2: 1, 3: 1, 11: 10}
    for i, text in texts.items():
        words = _lower(text).split()
        n = len({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}) if words else 0
        assert rows[i].n_shingles == n and rows[i].kept == (groups[i] == i)
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns
    assert near_duplicates.near_duplicates(none).count() == 0


def test_repeated_passages(docs, none, texts, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 20_000)
    size, first, words = 13, {}, {i: (t or "").split() for i, t in texts.items()}
    for i, w in words.items():
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k : k + size]), i)
    rows = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect() if r.doc_id is not None}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < i for j in range(size)}
        assert (rows[i].n_words, rows[i].n_removed) == (len(w), len(gone))
        assert rows[i].kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_duplicate_lines(docs, none, texts):
    found = line_duplicates.duplicate_lines(docs)
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == set(texts)
    removed = {i: r.removed_lines for i, r in rows.items() if r.n_removed}
    assert removed == {2: [0], 3: [0], 9: [1], 11: [0]}
    cut = {r.doc_id: r.text for r in line_duplicates.without_lines(docs, found).collect()}
    assert cut[9] == "\n".join(texts[9].split("\n")[::2]) and cut[1] == texts[1] and cut[4] is None
    assert line_duplicates.duplicate_lines(none).count() == 0


def test_lines_barely_alike_enough_are_found(spark):
    rng = random.Random(6)
    rows = []
    for i in range(3_000):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=80))
        # One letter changes 8 of 73 shingles: 65 of 81 are shared.
        rows += [(2 * i, line), (2 * i + 1, f"{line[:40]}-{line[41:]}")]
    found = line_duplicates.duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert found.where("n_removed = 1 and doc_id % 2 = 1").count() == 3_000


def test_license_scan(docs, none):
    rows = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (rows[9].n_base, rows[9].first_word, rows[9].labels, rows[9].score) == (1, 63, "mit", 1.0)
    assert rows[4].n_words == 0 and rows[4].first_word is None and rows[4].labels == ""
    assert license_scan.scan_licenses(none).count() == 0


def test_token_counts(docs, none, texts):
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in token_counts.count_tokens(docs, model).where("doc_id is not null").collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
    assert token_counts.count_tokens(none, model).count() == 0


def test_packing_round_trip(docs, none, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    pieces = packing.pack_with_files(docs.where("doc_id is not null")).toPandas()
    for doc_id, own in pieces.groupby("doc_id"):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [packing.END_ID]
        at = 0
        for p in own.sort_values("start").itertuples():
            part = b"".join(i.to_bytes(4, "little") for i in ids[at : at + p.length])
            assert p.start == at and p.ids_crc32 == zlib.crc32(part) and p.doc_tokens == len(ids)
            at += p.length
        assert at == len(ids)
    for _, own in pieces.groupby("sequence_id"):
        total = own.length.sum()
        assert total & (total - 1) == 0 and total <= packing.SEQUENCE_TOKENS
        assert list(own.sort_values("offset").offset) == [0, *own.sort_values("offset").length.cumsum()[:-1]]
    assert packing.pack_with_files(none).count() == 0


def test_related_documents_are_packed_together(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "SHARD_TOKENS", 1_000)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    known = sorted(w for w in tokenizer.get_vocab() if w.isascii() and w.isalpha() and w.islower() and len(w) > 5)
    rng = random.Random(5)
    rng.shuffle(known)
    topics = [known[100 + 10 * i : 110 + 10 * i] for i in range(20)]
    rows = [(i, " ".join(rng.sample(topics[i % 20], 8) + rng.choices(known[:100], k=90))) for i in range(200)]
    pieces = packing.pack_with_files(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    shards = {(p.doc_id % 20, p.sequence_id >> 32) for p in pieces}
    assert len({shard for _, shard in shards}) > 10
    # Ten documents of a topic dealt blindly would lie in eight shards or more.
    assert len(shards) < 5 * 20


def test_benchmark_leaks(spark, docs, none, texts):
    rng = random.Random(9)
    leaked = " ".join(texts[12].split()[70:110])
    items = spark.createDataFrame([(1, leaked.upper()), (2, _prose(rng, 30)), (3, None), (4, "")], "item_id long, text string")
    found = benchmark_leaks.benchmark_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(12, 1)]
    assert benchmark_leaks.drop_leaks(docs, items).count() == docs.count() - 1
    assert benchmark_leaks.benchmark_leaks(docs, items.limit(0)).count() == 0
    assert benchmark_leaks.benchmark_leaks(none, items).count() == 0


def test_copies_of_accented_items_are_leaks(spark):
    item = "Où est né Émile Zola, Écrivain À Époque Égale, Élu Être Éternel? Île Élevée Près Étang Éclairé Été"
    docs = spark.createDataFrame([(1, f"Some words. {item} And more."), (2, item.upper()), (3, "Où est")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "Who wrote this book? Nobody knows it")], "item_id long, text string")
    found = benchmark_leaks.benchmark_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.question_overlap, r.answer_overlap) for r in found) == [(1, 1, 1, 1), (2, 1, 1, 1)]


def test_quality_on_held_out_labels(spark, docs, none, data_dir):
    source = f"{data_dir}/sf0.01"
    scored = quality.document_quality(spark, source).where("held_out")
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", F.col("quality"))
    right = scored.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.9
    rows = spark.createDataFrame([(1, 1, 0), (7, None, 1)], "doc_id long, quality int, toxic int")
    assert quality.drop_low_quality(docs, rows).columns == docs.columns
    weights = quality.train_quality_model(none.select("text", F.lit(1).alias("label")))
    assert {r.score for r in quality.score_quality(docs, weights).collect()} == {0.5}
    assert quality.score_quality(none, weights).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    rows = [(5, "same text"), (9, "same text"), (5, "another text that is unique"), (None, "same text")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted((tuple(r) for r in exact_duplicates.drop_exact_duplicates(table).collect()), key=repr)
    assert left == sorted([(9, "same text"), (5, "another text that is unique"), (None, "same text")], key=repr)
    good, bad = "the people of the town met and spoke of it " * 5, "zq xv qq zz vx " * 9
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    known = spark.createDataFrame([(i, f"{good if i % 2 else bad}{i}") for i in range(400)], "doc_id long, text string")
    repeated = known.union(spark.createDataFrame([(7, bad), (8, good)], "doc_id long, text string"))
    kept = {(r.doc_id, r.text) for r in quality.drop_low_quality(repeated, labels.where("doc_id not in (7, 8)")).collect()}
    assert {(7, f"{good}7"), (8, good)} <= kept and not {(7, bad), (8, f"{bad}8")} & kept
    item = "Which river crosses the old town of Lindau twice? The small river Argen does, said nobody ever"
    leaky = spark.createDataFrame([(5, f"Read this. {item}"), (5, "clean text"), (None, item), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "Who wrote this book? Nobody knows it")], "item_id long, text string")
    assert {tuple(r) for r in benchmark_leaks.drop_leaks(leaky, items).collect()} == {(5, "clean text"), (None, None)}
    rng = random.Random(3)
    long, other = _prose(rng, 80), _prose(rng, 80)
    near = spark.createDataFrame([(5, long), (9, f"{long} end"), (9, other), (5, None)], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates.drop_near_duplicates(near).collect()} == {(5, long), (9, other), (5, None)}


def test_rows_without_an_id_link_others(spark):
    words = _prose(random.Random(8), 104).split()
    # Each text shares 90 % with the next one; the first and the last share less than 85 %.
    texts = [" ".join(words[i : i + 94]) for i in (0, 5, 10)]
    rows = [(1, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2])]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.component_id, r.kept) for r in found} == {1: (1, True), None: (1, True), 3: (1, False)}
    apart = near_duplicates.near_duplicates(spark.createDataFrame([rows[0], rows[3]], "doc_id long, text string"))
    assert {r.component_id for r in apart.collect()} == {1, 3}


def test_item_scores_do_not_depend_on_the_split(spark, monkeypatch):
    rng = random.Random(12)
    items = [(i, f"{_prose(rng, 12)}? {_prose(rng, 8)}") for i in range(60)]
    texts = [(i, f"{_prose(rng, 50)} {' '.join(w for w in text.split() if rng.random() > 0.1)}") for i, text in items]
    tables = [spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((texts, "doc_id"), (items, "item_id"))]
    whole = {tuple(r) for r in benchmark_leaks.benchmark_leaks(*tables).collect()}
    assert len(whole) > 30
    monkeypatch.setattr(benchmark_leaks, "INDEX_ITEMS", 13)
    parts = {r[:2]: r[2:] for r in map(tuple, benchmark_leaks.benchmark_leaks(*tables).collect())}
    assert parts == {r[:2]: pytest.approx(r[2:], abs=1e-5) for r in whole}
