"""Whitening, neighbour search and token alignment against brute force, on small tables made here with odd rows."""

import collections
import hashlib
import math
import os
import random
import struct

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplens.llm import collision_search, token_alignment, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, number int, id string, vector string"


def _stored(spark, folder, rows, schema):
    path = str(folder / "table.parquet")
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def vectors(spark, tmp_path_factory):
    """Invented vectors: clusters, exact copies, a constant dimension, and odd rows; names that the operators use are extra columns."""
    draws = np.random.default_rng(3)
    centres = draws.normal(size=(6, 12))
    rows = [(centres[k % 6] + draws.normal(size=12) * 0.4).astype(np.float32).tolist() for k in range(600)]
    rows[100:160] = [rows[0]] * 60
    for row in rows:
        row[7] = 0.0
    rows += [None, [], [0.0] * 12, [float("nan")] * 12, [1.0] * 11 + [None], [float("inf")] + [1.0] * 11, [1.0, 2.0]]
    table = [(k, row, 1, 2, "x", "y") for k, row in enumerate(rows)]
    return _stored(spark, tmp_path_factory.mktemp("vectors"), table, SCHEMA)


def _usable(vectors):
    rows = {row["vec_id"]: row["embedding"] for row in vectors.collect()}
    return {k: np.array(v, float) for k, v in rows.items() if v and len(v) == 12 and all(x is not None and math.isfinite(x) for x in v)}


def test_whitening_matches_the_eigenvectors_of_numpy(vectors):
    rows = _usable(vectors)
    grid = {k: np.floor(64 * v).astype(int) + 1_000_000 for k, v in rows.items()}
    points = np.unique(np.stack(list(grid.values())), axis=0)
    values, axes = np.linalg.eigh(np.cov(points.T, bias=True))
    found = whitening.whitened_components(vectors).collect()
    assert len(found) == len(rows) * 11  # one dimension never varies
    n, sums = len(points), [int(s) for s in points.sum(axis=0)]
    signs = {}
    for row in found:
        x, k = grid[row["vec_id"]], row["component"]
        assert (row["n"], row["deviation"]) == (n, sum((n * int(a) - s) ** 2 for a, s in zip(x, sums, strict=True)))
        expected = (x - points.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        if abs(expected) > 1e-6:
            sign = signs.setdefault(k, np.sign(expected * row["whitened"]))
            assert row["whitened"] == pytest.approx(sign * expected, rel=1e-6, abs=1e-9)
        assert row["explained"] == pytest.approx(values[-k] / values.sum())
        assert row["identity_error"] < 1e-9


def test_deviations_stay_exact_beyond_machine_words():
    model = whitening.Whitening(2, 10**9, [0, 0], np.eye(2), np.ones(2), 2.0)
    assert model.deviations(np.array([[1.0, 1.0], [4.0, 4.0]])) == [2 * 10**18, None]


@pytest.mark.parametrize("spectrum", [[5, 5, 5, 5], [3, 3, 1, 1], [1, 0, 0, 0], [0, 0, 0, 0], [1e6, 1, 1e-3, 1e-9], [2]])
def test_eigenvectors_also_when_values_repeat(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))[0]
    matrix = (turn * spectrum) @ turn.T
    values, found = whitening.eigenvectors(matrix)
    assert np.allclose(values, sorted(spectrum, reverse=True), atol=1e-9)
    assert np.allclose(found.T @ found, np.eye(len(spectrum)), atol=1e-12)
    assert np.allclose(matrix @ found, found * values, atol=1e-8)


def test_neighbours_match_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(collision_search, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(collision_search, "BLOCK_QUERIES", 20)
    rows = {k: v for k, v in _usable(vectors).items() if v.any()}
    found = collections.defaultdict(list)
    for row in collision_search.nearest_neighbours(vectors, every=10).collect():
        found[row["query_id"]].append((row["rank"], row["vec_id"], row["score"]))
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    hits = total = 0
    assert set(found) == {k for k in rows if k % 10 == 0}
    for query, near in found.items():
        near.sort()
        assert [rank for rank, _, _ in near] == [1, 2, 3, 4, 5]
        assert all(score == pytest.approx(cosine(rows[query], rows[k]), abs=1e-12) for _, k, score in near)
        best = sorted((-round(cosine(rows[query], v), 12), k) for k, v in rows.items() if k != query)[:5]
        hits += len({k for _, k, _ in near} & {k for _, k in best})
        total += 5
    assert hits / total >= 0.95
    assert [k for _, k, _ in found[0]] == [100, 101, 102, 103, 104]  # ties go to the smaller key


def test_few_vectors_and_none(spark, tmp_path):
    few = _stored(spark, tmp_path / "few", [(0, [1.0, 0.0]), (1, [0.0, 2.0]), (None, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(row) for row in collision_search.nearest_neighbours(few).orderBy("rank").collect()] == [(0, 1, None, pytest.approx(0.5**0.5)), (0, 2, 1, 0.0)]
    for k, rows in enumerate(([], [(0, None)], [(0, [1.0, 2.0])])):
        table = _stored(spark, tmp_path / str(k), rows, "vec_id long, embedding array<float>")
        assert collision_search.nearest_neighbours(table).collect() == []
        assert whitening.whitened_components(table).collect() == []


def _texts():
    """Invented prose in several scripts, with odd texts."""
    r = random.Random(2)
    words = "the cat sat, on naïve Straße don't 東京 42 3.14 über-lang  two\n\nlines x=y; ...... ═══ 🙂".split(" ")
    texts = [" ".join(r.choice(words) for _ in range(r.randint(1, 200))) for _ in range(60)]
    return texts + [None, "", " ", "▁", "a ▁b", "<|endoftext|> </s>", "the cat", "the cat", "a" * 5000, "\x00\ttab", "=" * 3001 + "ab" * 700]


def _brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = token_alignment._byte_letters()
    piece = lambda k: bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode()
    documents = []
    for text in texts:
        groups, whole = [], (" " + (text or "")).encode()
        a = [(k, bytes(letters[c] for c in first.id_to_token(k))) for k in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(k, piece(k)) for k in second.encode(text)] if text else []
        if text and b"".join(x for _, x in a) == whole == b"".join(x for _, x in b):
            while a:
                left, right, size = [a.pop(0)], [b.pop(0)], lambda side: sum(len(x) for _, x in side)
                while size(left) != size(right):
                    if size(left) < size(right):
                        left.append(a.pop(0))
                    else:
                        right.append(b.pop(0))
                groups.append(([k for k, _ in left], [k for k, _ in right]))
        documents.append(groups)
    links = [collections.Counter((a, b) for left, right in groups for a in left for b in right) for groups in documents]
    counts = collections.Counter(pair for own in links for pair in own)
    highest = collections.defaultdict(int)
    for (a, _), count in counts.items():
        highest[a] = max(highest[a], count)
    for groups, own in zip(documents, links, strict=True):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), own.total(),
            sum(n for pair, n in own.items() if counts[pair] == highest[pair[0]]), sum(n * counts[pair] for pair, n in own.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("small", [False, True])
def test_alignment_matches_brute_force(spark, tmp_path, monkeypatch, small):
    texts = _texts()
    docs = _stored(spark, tmp_path, [(k, text, 1, 2) for k, text in enumerate(texts)], "doc_id long, text string, block int, id int")
    if small:  # many blocks and parts, and every group linked by different tokens
        for name, value in dict(PART_DOCUMENTS=3, BLOCK_BYTES=2000, WIDE=0).items():
            monkeypatch.setattr(token_alignment, name, value)
    folder = os.environ["TOKENIZER_DIR"]
    found = token_alignment.alignment_scores(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(row)[1:] for row in found.orderBy("doc_id").collect()] == list(_brute_force(texts))


def test_alignment_of_an_empty_table(spark, tmp_path):
    docs = _stored(spark, tmp_path, [], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    assert token_alignment.alignment_scores(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).collect() == []
