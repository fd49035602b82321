"""Where the test data folders lie."""

from __future__ import annotations

import os


def data_dir(name: str) -> str:
    """Path of one data folder (``sf0.001``, ``sf0.01``, ``odd``, ...) below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
