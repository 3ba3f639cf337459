"""The whole corpus pipeline on small tables made here, odd rows included."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, folder, texts, benchmark, labels):
    tables = {
        "documents": ([(k, text, "en", "web", len(text or "")) for k, text in enumerate(texts)], SCHEMA),
        "benchmark": ([(k, text) for k, text in enumerate(benchmark)], "item_id long, text string"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_pipeline_on_odd_rows(spark, tmp_path):
    draws = random.Random(1)
    prose = lambda n: " ".join(f"{draws.choice('ab cd ef gh ij kl'.split())}{draws.randint(0, 5000)}" for _ in range(n))
    copied, item, passage = prose(120), prose(30), prose(60)
    texts = [prose(150), copied, copied, copied + " more", f"{prose(40)} {item} {prose(40)}", prose(30_000), "", None, " \n ", f"{prose(50)} {passage}", f"{passage} {prose(50)}"]
    folder = _write(spark, tmp_path, texts, [item], [(k, 1, 0) for k in range(len(texts))])
    rows = {row["doc_id"]: row for row in corpus_pipeline.run(spark, folder).collect()}
    plain = lambda text: text.replace("</w>", "").replace(" ", "")
    assert len(rows.keys() & {1, 2, 3}) == 1  # one of the copies
    assert rows.keys() - {1, 2, 3} == {0, 5, 6, 7, 8, 9, 10}  # all but the one with the benchmark item
    assert plain(rows[0]["decoded"]) == plain(texts[0])
    assert plain(rows[5]["decoded"]) == plain(texts[5])
    assert [list(rows[k]["ids"]) for k in (6, 7, 8)] == [[], [], []]
    cut = passage.replace(" ", "")
    assert all(cut not in plain(row["decoded"]) for row in rows.values())


def test_pipeline_on_an_empty_table(spark, tmp_path):
    folder = _write(spark, tmp_path, [], ["an item of the benchmark with some more words in it"], [])
    assert corpus_pipeline.run(spark, folder).collect() == []
