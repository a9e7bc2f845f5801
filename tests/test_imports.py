"""Every module imports on its own, in a fresh interpreter, without a Spark
session: no import cycle depends on which module is loaded first."""

import pkgutil
import subprocess
import sys
from pathlib import Path

import pytest

import tillroll

ROOT = Path(tillroll.__file__).resolve().parent.parent
MODULES = sorted(
    m.name for m in pkgutil.walk_packages(tillroll.__path__, prefix="tillroll.") if not m.name.endswith("__main__")
)


@pytest.mark.parametrize("module", MODULES)
def test_module_imports_alone(module):
    done = subprocess.run([sys.executable, "-c", f"import {module}"], cwd=ROOT, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
