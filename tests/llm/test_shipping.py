"""Test that operators running Python in tasks work when executors cannot import the library."""

import os
import subprocess
import sys
from pathlib import Path

import rigtally

PROGRAM = """
import sys
from functools import partial

library, input_dir = sys.argv[1:]
sys.path.insert(0, library)
from rigtally.llm import queries
from rigtally.session import build_session, run_together

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "2"})
with_python = (
    queries.document_token_counts,
    queries.document_languages,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.near_duplicates,
)
runs = {q: partial(lambda query: len(query(spark, input_dir).collect()), q) for q in with_python}
print(set(run_together(spark, runs).values()))
"""


def test_queries_run_without_library_on_executors(data_dir, tmp_path):
    library_root = Path(rigtally.__file__).resolve().parents[1]
    result = subprocess.run(
        [sys.executable, "-c", PROGRAM, library_root, data_dir.resolve() / "sf0.001"],
        cwd=tmp_path,
        env={name: value for name, value in os.environ.items() if name != "PYTHONPATH"},
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.stdout.strip() == "{200}", result.stderr[-3000:]
