import corpus_pipeline
from touchcredit.llm.simhash import keep_one_of_each_group

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(3, text), (3, text), (9, text + " end"), (None, text), (None, None), (5, ""), (6, "something else here"), (3, "another text of three")]
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in rows], COLUMNS)
    got = sorted((r.doc_id, r.text) for r in keep_one_of_each_group(docs).collect())
    assert got == sorted([(3, text), (5, ""), (6, "something else here"), (3, "another text of three")])


def test_stages_take_odd_and_empty_tables(spark, tmp_path):
    shared = "this line stands in both of them\n"
    rows = [(1, shared + "first own line of this text", "en", "a", 1), (2, shared + "second own line of that text", "en", "a", 1), (3, None, None, None, None), (3, None, None, None, None), (None, "", "en", "b", 0)]
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for k, table in enumerate((rows, [])):
        docs = spark.createDataFrame(table, COLUMNS)
        for name, stage in corpus_pipeline.STAGES:
            columns = docs.columns
            stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"{k}-{name}"))
            docs = spark.read.parquet(str(tmp_path / f"{k}-{name}"))
            assert name == "packing" or docs.columns == columns
            if name == "line dedup" and table:
                assert {r.doc_id: r.text for r in docs.collect()}[2] == "second own line of that text"
    assert docs.count() == 0
