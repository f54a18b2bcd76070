"""The pipeline on documents made for it: each stage's decision takes effect."""

import random

import pytest

import corpus_pipeline
from tests.support import data_dir


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)

    def prose(n):
        return " ".join("".join(rng.choice("aeiou") + rng.choice("bdlmnrst") for _ in range(rng.randrange(1, 4)))
                        for _ in range(n)).capitalize() + "."

    item, copied, line = prose(30), prose(120), prose(12)
    good = [prose(150) for _ in range(60)]
    docs = [(i, f"{t}\n{line}" if i < 20 else t) for i, t in enumerate(good)]
    docs += [(100 + i, " ".join(w + "$$$%%%" for w in prose(150).split())) for i in range(15)]
    docs += [(200, copied), (201, copied + " extra"), (202, copied), (202, copied), (300, f"{prose(50)} {item} {prose(50)}"), (301, None)]
    table = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in docs],
                                  "doc_id bigint, text string, lang string, source string, n_chars bigint")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i, _ in docs if i % 3 and i < 200],
                          "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(60)) | {200} <= kept and not kept & {201, 202, 300}
    assert len([i for i in kept if 100 <= i < 200]) <= 1


@pytest.mark.parametrize("scale", ["odd"])
def test_stages_keep_the_columns(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, data_dir(scale))
        assert after.columns == docs.columns and 0 < after.count() <= before.count()
