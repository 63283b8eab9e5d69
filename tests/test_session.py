"""The library reaches executors that cannot import it from their own path."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from retailforge.session import build_session, send_library
spark = build_session(master="local[2]")
send_library(spark)
send_library(spark)  # a second time changes nothing

def where(batches):
    import retailforge
    for batch in batches:
        yield batch.assign(found=retailforge.__name__)[["found"]]

print(spark.range(1).mapInPandas(where, "found string").first()[0])
"""


def test_library_is_sent_to_executors(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, str(Path(__file__).resolve().parents[1])], cwd=tmp_path, env=env,
                          capture_output=True, text=True, timeout=120, check=False)
    assert done.stdout.split() == ["retailforge"], done.stderr[-2000:]
