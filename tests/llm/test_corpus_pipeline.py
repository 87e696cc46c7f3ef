"""The stages from raw documents to sequences, on made-up documents whose columns clash with the stages' own."""

import random

import pytest

pytest.importorskip("dockfeeds.llm")

import corpus_pipeline as pipeline

WORDS = "river mill field stone bridge quiet autumn walker lantern market harbour slate copper orchard winter path".split()
NOTICE = "All rights belong to the authors of this page"
SCHEMA = "doc_id long, text string, score string, n_lines int, n_dropped string, row string, `odd.name` int"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(4)
    texts = {i: prose(rng, 80) for i in range(60)}
    texts |= {i: prose(rng, 80).upper().replace(" ", "!!$ ") for i in range(60, 120)}
    for i in range(12):
        texts[i] += f"\n {NOTICE.upper()}\t"
    texts[200] = texts[20] + " closing"
    item = prose(rng, 30)
    texts[201] = f"{prose(rng, 40)} {item} {prose(rng, 40)}"
    texts |= {202: None, 203: "", 204: texts[21]}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "own", i, "own", "own", i) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60)) for i in range(120) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def kept(stage, spark, docs, folder):
    rows = stage(spark, docs, folder)
    assert rows.columns == docs.columns
    found = {r["doc_id"]: r for r in rows.collect()}
    assert all((r["score"], r["n_lines"], r["n_dropped"], r["row"], r["odd.name"]) == ("own", i, "own", "own", i) for i, r in found.items())
    return {i: r["text"] for i, r in found.items()}


def test_each_stage(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = kept(pipeline.good_text, spark, docs, folder)
    assert set(range(60)) <= set(good) and not set(good) & set(range(60, 120))
    lines = kept(pipeline.own_lines, spark, docs, folder)
    assert {i: (t or "") for i, t in lines.items()} == {i: (t or "").split("\n")[0] for i, t in texts.items()}
    distinct = kept(pipeline.distinct_documents, spark, docs, folder)
    assert len({20, 200} & set(distinct)) == len({21, 204} & set(distinct)) == 1
    assert set(texts) - set(distinct) <= {20, 200, 21, 204}
    clean = kept(pipeline.clean_of_benchmark, spark, docs, folder)
    assert set(texts) - set(clean) == {201}


def test_character_counts_follow_the_text(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").selectExpr("doc_id", "text", "int(length(text)) n_chars")
    rows = pipeline.own_lines(spark, docs, corpus[0])
    assert rows.dtypes == docs.dtypes
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows.collect())


def test_whole_run(spark, corpus):
    placed = pipeline.run(spark, corpus[0]).collect()
    found = {r["doc_id"] for r in placed}
    assert set(range(60)) - {20, 21} <= found and not found & {*range(60, 120), 201}
    by_sequence = {}
    for r in placed:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in by_sequence.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048


def test_no_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, corpus[0]).count() == 0
