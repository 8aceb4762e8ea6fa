from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import wearcast


def test_worker_histograms_module_does_not_import_mllib():
    script = "import sys, wearcast.ml.histograms; print('pyspark.ml' in sys.modules)"
    root = Path(wearcast.__file__).parents[1]
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=root, text=True
    )
    assert stdout.strip() == "False"
