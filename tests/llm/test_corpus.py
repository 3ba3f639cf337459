"""Corpus operators against brute force, on small tables made here with odd rows (null, empty, repeated, long)."""

import collections
import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import bpe, decontaminate, near_duplicates, quality_model, quality_rules, sharding, substrings, suffix_arrays, toxicity, url_filter
from shoplens.llm.components import connected_components
from shoplens.llm.rows import number_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, row string, number int, result string"


def _texts():
    """Invented prose: copies, near copies, a shared passage, and odd rows."""
    r = random.Random(4)
    prose = lambda n: " ".join(r.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + str(r.randint(0, 60)) for _ in range(n))
    passage, base = prose(70), prose(200)
    texts = [prose(r.randint(1, 300)) for _ in range(40)] + [f"{prose(20)}\n{passage} {prose(30)}" for _ in range(5)]
    for k in range(12):
        words = base.split()
        for _ in range(k):
            words[r.randrange(200)] = "changed"
        texts.append(" ".join(words))
    return texts + [None, "", " \t\n ", "one", "one", "É é ß   x", "again " * 400, prose(20_000), texts[0], texts[0].upper()]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Stored as Parquet; row, number and result are extra columns whose names the operators use themselves."""
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    rows = [(k, text, "r", 1, None) for k, text in enumerate(_texts())]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def _words(text):
    return WORD.findall(text or "")


def _repeated(texts, length):
    seen = collections.Counter(tuple(w[i : i + length]) for w in map(_words, texts) for i in range(len(w) - length + 1))
    marks = []
    for words in map(_words, texts):
        own = [False] * len(words)
        for i in range(len(words) - length + 1):
            if seen[tuple(words[i : i + length])] > 1:
                own[i : i + length] = [True] * length
        marks.append(own)
    return marks


def test_repeated_passages_are_removed_exactly(docs, nothing):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substrings.repeat_digests(docs).collect()}
    texts = _texts()
    for k, marks in enumerate(_repeated(texts, 35)):
        kept = " ".join(w for w, gone in zip(_words(texts[k]), marks, strict=True) if not gone)
        assert got[k] == (len(marks), sum(marks), hashlib.sha256(kept.encode()).hexdigest())
    cut = substrings.remove_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(texts)
    assert cut.where("doc_id = 57").first().text is None
    assert substrings.repeat_digests(nothing).count() == 0


def test_sparse_suffixes_find_the_repeated_passages(docs, nothing):
    found = collections.defaultdict(set)
    for r in suffix_arrays.repeated_passages(docs).collect():
        found[r.doc_id].update(range(r.first_word, r.first_word + r.n_words))
    marks = _repeated(_texts(), 50)
    wanted = {(k, i) for k, own in enumerate(marks) for i, m in enumerate(own) if m}
    got = {(k, i) for k, own in found.items() for i in own}
    assert got == wanted
    assert suffix_arrays.repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("block", [10_000, 50])
def test_passages_around_common_wording_are_all_found(spark, tmp_path, block):
    """Made-up texts: pairs share 31 words of their own before 20 words that all texts share; some repeat one word."""
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, block)
    r = random.Random(8)
    prose = lambda n: " ".join(str(r.randrange(10**6)) for _ in range(n))
    common = prose(20)
    texts = [f"{prose(9)} {own} {common} {prose(9)}" for own in (prose(31) for _ in range(400)) for _ in range(2)]
    ending = prose(45)
    texts += [f"{prose(5)} {'so ' * n}{ending} {prose(5)}" for n in (12, 29)] + [prose(3) + " no" * n for n in (50, 61, 77)]
    path = f"{tmp_path}/documents"
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(path)
    found = collections.defaultdict(set)
    for x in suffix_arrays.repeated_passages(spark.read.parquet(path)).collect():
        found[x.doc_id].update(range(x.first_word, x.first_word + x.n_words))
    spark.conf.set(batch, before)
    assert all({i for i, m in enumerate(own) if m} == found[k] for k, own in enumerate(_repeated(texts, 50)))


@pytest.mark.parametrize("block", [1000, 4])
def test_near_duplicates_equal_brute_force(docs, nothing, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    texts = [re.sub("[A-Z]+", lambda m: m[0].lower(), t or "") for t in _texts()]
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for w in map(_words, texts)]
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= 85 * len(one | other):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: group.index(g) for g in set(group)}
    rows = near_duplicates.duplicate_groups(docs, shingle=3, similarity=0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {k: (len(sets[k]), smallest[g], k == smallest[g]) for k, g in enumerate(group)}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert near_duplicates.duplicate_groups(nothing, 3, 0.85).count() == 0


def test_row_numbers_do_not_depend_on_how_files_are_cut(docs):
    spark, tasks, found = docs.sparkSession, "spark.sql.files.minPartitionNum", []
    for least in (1, 50):
        spark.conf.set(tasks, least)
        found.append({r.doc_id: r.number for r in number_rows(spark.read.parquet(*docs.inputFiles())).select("row.doc_id", "number").collect()})
    spark.conf.unset(tasks)
    assert found[0] == found[1] and len(set(found[0].values())) == len(found[0])


def test_near_duplicates_stay_right_when_files_are_cut_anew(docs, monkeypatch):
    """Spark deals files to tasks by the cores it has, which may change between the jobs of one run."""
    spark, tasks = docs.sparkSession, "spark.sql.files.minPartitionNum"
    wanted = {tuple(r) for r in near_duplicates.duplicate_groups(docs, 3, 0.85).collect()}
    stored = near_duplicates._stored

    def store(df, job):
        result = stored(df, job)
        spark.conf.set(tasks, 1)
        return result

    monkeypatch.setattr(near_duplicates, "_stored", store)
    anew = spark.read.parquet(*docs.inputFiles())
    spark.conf.set(tasks, 50)
    try:
        assert {tuple(r) for r in near_duplicates.duplicate_groups(anew, 3, 0.85).collect()} == wanted
    finally:
        spark.conf.unset(tasks)


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.8, 0.85, 1.0])
def test_bands_miss_few_pairs_at_any_similarity(similarity):
    bands, rows = near_duplicates.band_shape(similarity)
    assert (1 - similarity**rows) ** bands <= 3e-6


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(0, 30)] + [(100, k) for k in range(90, 99)] + [(7, 7), (5, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(31), 0) | dict.fromkeys([*range(90, 99), 100], 90)


def test_encoding_equals_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    texts = _texts()
    for r in bpe.encode(docs, path).select("row.doc_id", "result.*").collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    r = random.Random(5)
    for letters in ("abcdefghijklmnopqrstuvwxyz", "aA", "the'sre'll", "éàüß漢字", "0123ab", "a!?.b", "a", "ab \n' s", ["<|endoftext|>", "a", "\u0301", " "]):
        text = "".join(r.choice(letters) for _ in range(3000))
        assert bpe.encode_long(library, text, leaf=16).tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_documents_are_encoded_in_halves(data_root, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library, encoder = Tokenizer.from_file(path), bpe.Encoder(Path(path).read_text(encoding="utf-8"))
    joins, join = [], bpe._join
    monkeypatch.setattr(bpe, "_join", lambda *arguments: joins.append(1) or join(*arguments))
    texts = pq.read_table(data_root / "sf0.01" / "documents.parquet", columns=["text"])["text"].combine_chunks()
    ids, offsets = encoder.encode(texts[1:])
    for k, text in enumerate(texts[1:].to_pylist()):
        assert ids[offsets[k] : offsets[k + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids
    assert joins


def test_encoding_an_empty_table(nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    assert bpe.encode(nothing, path).count() == bpe.token_digests(nothing, path).count() == 0


def test_leaks_with_changed_words_are_found(spark, docs, nothing):
    r = random.Random(6)
    items = [" ".join("".join(r.choice("abcdefg") for _ in range(5)) for _ in range(30)) for _ in range(6)]
    words = items[0].split()
    words[3], words[17] = "other", "words"
    leaked = ["before " + items[1].upper() + ", after", " ".join(words), "x " * 50 + items[2], "clean text " * 20, " ".join(items[3].split()[:12]), None]
    texts = spark.createDataFrame(list(enumerate(leaked)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short"), (None, items[0])], "item_id long, text string")
    found = {(x.doc_id, x.item_id, x.distance) for x in decontaminate.benchmark_leaks(texts, benchmark).collect()}
    assert found == {(0, 1, 0), (1, 0, 2), (2, 2, 0)}
    blocks = decontaminate.mark_leaks(texts, benchmark, block_bytes=300).select("row.doc_id", F.inline("result")).collect()
    assert {(x.doc_id, x.item_id, x.distance) for x in blocks} == found
    assert decontaminate.mark_leaks(docs, benchmark).where("size(result) > 0").count() == 0
    assert decontaminate.benchmark_leaks(nothing, benchmark).count() == 0


def test_short_items_are_found_as_exact_copies(spark):
    texts = spark.createDataFrame([(0, "so what is the capital Of France? it is"), (1, "what is the capital of Spain"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "What is the capital of France"), (8, ""), (9, "?!")], "item_id long, text string")
    assert [tuple(row) for row in decontaminate.benchmark_leaks(texts, items).collect()] == [(0, 7, 0, 6)]


def test_bit_parallel_distance_equals_the_table():
    r = random.Random(1)
    for _ in range(300):
        pattern, text = ([r.randint(0, 3) for _ in range(r.randint(least, 80))] for least in (1, 0))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(pattern, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontaminate.best_distance(pattern, text) == min(row)


def test_shards_are_whole_and_grow_by_one(docs, nothing):
    texts = _texts()
    rows = sharding.shard_listing(docs).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {k: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in enumerate(texts)}
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sharding.shard_listing(nothing).count() == 0


def test_rules_count_as_plain_python_does(docs, nothing):
    rows = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    for k, (text, marks) in enumerate(zip(_texts(), _repeated(_texts(), 5), strict=True)):
        words, own = _words(text), _repeated([text], 5)[0]
        lines = [x for x in (text or "").split("\n") if _words(x)]
        got = rows[k]
        assert (got.n_words, got.word_chars, got.n_repeat_words, got.n_dup_lines) == (len(words), sum(map(len, words)), sum(own), len(lines) - len(set(lines)))
        assert got.base_failed == (len(words) < 10 or 100 * sum(own) > 20 * len(words)) and len(marks) == len(words)
    assert quality_rules.quality_verdicts(nothing).count() == 0


def test_addresses(spark):
    urls = ["http://a.Example.ORG/es/1?x", "https://example.org/en/12", "http://b.org", "http://x.com/de/?q", "http://www.cheap-pills.net/en/3", "http://reading.net/en/3", None, "no address"]
    rows = {r.page_id: r for r in url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [(rows[k].host, rows[k].path, rows[k].rule, rows[k].verdict) for k in range(4)][:2] == [("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block")]
    assert rows[2].rule is None and rows[3].rule == "com/de/" and rows[3].verdict == "block"
    assert rows[4].verdict == "block" and rows[5].verdict == "allow" and rows[6].host == rows[7].path == ""


@pytest.mark.parametrize(("function", "label", "least"), [(quality_model.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.95)])
def test_scores_of_held_out_documents(spark, tmp_path, function, label, least):
    """Made-up texts: bad ones repeat a word or hold an insult."""
    r = random.Random(2)
    rows = []
    for k in range(1200):
        words = [r.choice("the of and to in is that for with was".split()) + r.choice(["", "", " tree", " house."]) for _ in range(60)]
        bad = k % 4 == 0
        if bad:
            words = ["spam"] * 60 if label == "quality" else [*words[:30], "idiots", *words[30:]]
        rows.append((k, " ".join(words), int(bad == (label == "toxic"))))
    path = f"{tmp_path}/documents"
    spark.createDataFrame([*rows, (5000, None, None), (5001, "", None)], "doc_id long, text string, label int").write.parquet(path)
    stored = spark.read.parquet(path)
    scores = function(stored.drop("label"), stored.select("doc_id", F.col("label").alias(label))).toPandas().set_index("doc_id")
    assert len(scores) == 1202 and scores.score.between(0, 1).all()
    tested = [(k, y) for k, _, y in rows if zlib.crc32(str(k).encode()) % 5 == 0]
    assert scores.held_out[[k for k, _ in tested]].all()
    assert np.mean([scores.predicted[k] == y for k, y in tested]) >= least


def test_models_without_labels_score_without_error(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_model.quality_scores(nothing, labels).count() == toxicity.toxicity_scores(nothing, labels).count() == 0
    assert toxicity.fit_sentences([], np.zeros(0)).score_texts(pa.array(["a b", None]))[0].max() < 1e-6
