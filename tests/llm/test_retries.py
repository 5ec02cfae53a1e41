"""Check that task retries do not change results. Runs in a subprocess because the shared session does not retry tasks."""

import subprocess
import sys
from pathlib import Path


def test_task_retries_preserve_results_on_workers_without_package_installed(
    tiny_market, tmp_path
):
    command = [
        sys.executable,
        "-m",
        "tests.llm.failing_tasks",
        tiny_market,
        str(tmp_path),
    ]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=900)
