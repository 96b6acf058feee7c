"""Tests for the CLI and the session setup that lets operators run on executors without the library installed."""

import subprocess
import sys
from pathlib import Path

from entrymart.llm.__main__ import main
from entrymart.llm.tasks import prepare_session
from tests.compare import assert_rows
from tests.llm.corpus import documents


def test_cli_writes_job_output(spark, tmp_path):
    documents(spark, ["a", "A"]).write.parquet(str(tmp_path / "documents.parquet"))
    main(["exact_duplicates", str(tmp_path), str(tmp_path / "result")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")).select("doc_id", "kept"),
        [(0, False), (1, True)],
    )


def test_operator_is_importable_from_shipped_archive(spark, tmp_path):
    prepare_session(spark)
    (archive,) = [path for path in sys.path if Path(path).match("entrymart-*.zip")]
    script = f"import sys; sys.path.insert(0, {archive!r}); import entrymart.llm.language_id as m; print(m.__file__)"
    assert subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path, text=True
    ).startswith(archive)


def test_prepare_session_preserves_configured_arrow_batch_size(spark):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(conf_key, "1000")
    prepare_session(session)
    assert session.conf.get(conf_key) == "1000"
