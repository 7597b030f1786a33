"""Large CSV files, read by several tasks although their fields may hold line breaks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.sources import ingest_raw_csv

# Rows made up for the test, some of them malformed on purpose.
ROWS = [
    "1,plain,x", '2,"two{end}lines",x', '3,"a ""quoted"" word",x', '4,5" pipe,x', '5,"comma, and{end}{end}""break""",x', "",
    "6, kept ,", '7,"",x', '8,"shut"rest,x', "9,few", "10,a,b,too many", '11,"{end}","{end},"', '12,"a"b,"c{end}d"', "13,é,x",
    '14,"' + "long, {end}" * 60 + '",x',
]


@pytest.fixture()
def task_bytes(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, size)
    spark.conf.set(name, before)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("size", ["90b", "257b", "1000b"])
def test_split_files_have_the_same_rows(spark, tmp_path, task_bytes, end, size):
    for name, times in (("a b", 7), ("c", 3)):
        lines = ["ID,note,Other", *(row.replace("{end}", end) for row in ROWS * times)]
        (tmp_path / f"{name}.csv").write_text(end.join(lines) + end, encoding="utf-8", newline="")

    def rows():
        return Counter(ingest_raw_csv(spark, str(tmp_path), ["id", "note", "other", "missing"]).drop("loaded_at").collect())

    whole = rows()
    assert whole.total() == 10 * (len(ROWS) - 1)
    task_bytes(size)
    assert rows() == whole


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path, task_bytes):
    (tmp_path / "one.csv").write_text("id,note\n" + "".join(f'{i},"a\nb"\n' for i in range(4000)))
    task_bytes("8k")
    per_task = ingest_raw_csv(spark, str(tmp_path), ["id", "note"]).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 4000
    assert max(r["count"] for r in per_task) < 1500
