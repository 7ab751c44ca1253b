import pyarrow as pa

from tests.support import add_parquet_file, index_by_key
from trapline import cli
from trapline.llm import queries
from trapline.llm.__main__ import main


def test_every_operator_is_discovered_as_a_job():
    assert len(cli.discover_jobs(queries)) == 13


def test_job_saves_full_result_regardless_of_show_limit(spark, tmp_path, out, capsys):
    add_parquet_file(
        tmp_path,
        "documents",
        pa.table({"doc_id": [1, 2, 3], "text": ["Same", "same", None]}),
    )
    main(["exact_duplicates", str(tmp_path), "--save", out, "--show", "1"])
    assert "keep_id" in capsys.readouterr().out
    assert index_by_key(spark.read.parquet(out), "doc_id", "keep_id") == {
        1: 2,
        2: 2,
        3: 3,
    }
