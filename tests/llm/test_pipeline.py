"""The corpus pipeline over a table folder with nulls and repeated rows."""

import os

import corpus_pipeline
from hourcast.llm import stages


def test_each_stage_feeds_the_next(spark, data_dir):
    tables = f"{data_dir}/odd" if os.path.isdir(f"{data_dir}/odd") else f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    before = docs.count()
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, tables)
        last = k == len(corpus_pipeline.STAGES) - 1
        assert docs.columns == (["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] if last else columns)
        if k < 2:
            after = docs.count()
            assert 0 < after < before
            before = after
        docs = docs.checkpoint()
    assert docs.where("n_tokens is null or n_tokens = 0").count() == 0


def test_stages_judge_rows_with_null_and_repeated_ids(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    fine = [" ".join(f"w{t}x{k}" for k in range(60)) for t in range(5)]
    rows = [(1, fine[0], "a"), (1, "too short", "a"), (None, fine[1], "a"), (None, "short", "a"), (2, fine[2], "a"), (2, fine[2], "a"),
            (None, fine[2], "a"), (None, fine[3], "b"), (3, fine[4], "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    of = lambda found: sorted(map(tuple, found.collect()), key=str)
    good = stages.reject_low_quality(spark, docs, str(tmp_path))
    assert of(good) == sorted([r for r in rows if "short" not in r[1]], key=str)
    single = stages.keep_one_of_each_group(spark, good, str(tmp_path))
    assert of(single) == sorted([rows[k] for k in (0, 2, 4, 7, 8)], key=str)
    # Source a is due 5/7 of 1.5 times all words, more than twice its own: each row twice; b takes the rest.
    many = spark.createDataFrame([(None, fine[0], "a")] * 3 + [(1, fine[1], "a")] * 3 + [(None, fine[2], "b")] * 6, docs.schema)
    taken = stages.take_mix(spark, many, str(tmp_path)).groupBy("source").count().collect()
    assert dict(map(tuple, taken)) == {"a": 12, "b": 6}


def test_stages_take_empty_tables_and_any_column_names(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    fine = [" ".join(f"w{t}x{k}" for k in range(60)) for t in range(3)]
    names = ["doc_id", "text", "source", "copies", "copy", "_row", "size", "place", "component_id", "n_words"]
    docs = spark.createDataFrame([(i, t, "a", *"bcdefgh") for i, t in enumerate(fine)], names)
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, empty = stage(spark, docs, str(tmp_path)), stage(spark, empty, str(tmp_path))
        assert docs.columns == names and {tuple(r)[3:] for r in docs.collect()} == {tuple("bcdefgh")}
        assert empty.columns == names and empty.count() == 0
    last = corpus_pipeline.STAGES[-1][1]
    assert last(spark, docs, str(tmp_path)).count() == docs.count() and last(spark, empty, str(tmp_path)).count() == 0
