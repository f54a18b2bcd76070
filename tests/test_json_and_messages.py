"""Strict JSON reading: whole texts only, typed records, files of lines."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowscope.plans.explore_jobs import episode_file_documents
from flowscope.sources.json import is_json_object


def test_only_whole_json_objects_count(spark):
    # Made-up texts: the first group is valid JSON objects, the second is not.
    good = ['{}', ' {"a": 1}\n', '{"a":1,"a":2}', '{"a":{"b":[1,null,"x"]}}', '{"a":"\\u00e9\U0001f600"}']
    bad = ['{"a":1} junk', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}] x', "{'a':1}", '{"a":NaN}', '{"a":1',
           "[]", "42", "null", "", '"{}"', None]
    rows = spark.createDataFrame([(t, True) for t in good] + [(t, False) for t in bad], "t STRING, ok BOOLEAN")
    assert [r.t for r in rows.where(is_json_object(F.col("t")) != F.col("ok")).collect()] == []


def test_json_files_keep_their_name_and_set_bad_lines_aside(spark, tmp_path):
    # Made-up episode lines, the second one cut off.
    for name, text in {"a.json": '{"id":1,"runtime":30,"new":true}\r{"id":\n', "7": '{"id":2,"rating":{"average":8}}\r\n'}.items():
        folder = tmp_path / "files" / f"file_name={name}"
        folder.mkdir(parents=True)
        (folder / "part.txt").write_bytes(text.encode())
    docs = episode_file_documents(spark, str(tmp_path / "files"), str(tmp_path / "bad"))
    got = {(r.file_name, r.id, r.runtime, r.rating and r.rating.average) for r in docs.collect()}
    assert got == {("a.json", 1, "30", None), ("7", 2, None, 8.0)}
    assert [tuple(r) for r in spark.read.json(str(tmp_path / "bad")).select("file_name", "value").collect()] == [
        ("a.json", '{"id":')]
