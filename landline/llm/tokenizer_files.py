"""Public tokenizer files, read once on the driver and shipped to the tasks."""

from __future__ import annotations

import os
from pathlib import Path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of tokenizer file ``name`` in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
