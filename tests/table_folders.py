"""Where the test tables are."""

from __future__ import annotations

import os
from pathlib import Path


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)
