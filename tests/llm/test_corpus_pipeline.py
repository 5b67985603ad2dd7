"""The whole corpus pipeline over the test tables."""

import corpus_pipeline
from quoteflow.session import read_table


def test_pipeline(spark, data_root):
    folder = f"{data_root}/odd"
    docs = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == read_table(spark, folder, "documents").columns
        assert docs.count() <= before, name
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0 and packed.where("used > capacity").count() == 0


def test_packed_sequences_keep_the_order_of_files(spark, tmp_path):
    # Later files are larger, and Spark reads large files first.
    for k in range(4):
        rows = spark.range(k * 1000, k * 1000 + 50 * (k + 1)).selectExpr("id as doc_id", "repeat(sha2(string(id), 512), 15) as text")
        rows.coalesce(1).write.parquet(f"{tmp_path}/{k}")
        part = next((tmp_path / str(k)).glob("part-*.parquet"))
        (tmp_path / "all").mkdir(exist_ok=True)
        (tmp_path / "all" / f"part-{k:05}.parquet").write_bytes(part.read_bytes())
    packed = corpus_pipeline.pack(spark, spark.read.parquet(f"{tmp_path}/all"), "")
    packed.write.parquet(f"{tmp_path}/packed")
    found = spark.read.parquet(f"{tmp_path}/packed").orderBy("position").collect()
    firsts = [r["pieces"][0]["doc_id"] for r in found]
    assert len(found) > 100 and firsts == sorted(firsts)
