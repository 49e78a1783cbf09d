"""Where the test tables lie, and where tests write."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from clickflow.plans.loads import Destination


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under the folder that TEST_DATA_DIR names."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def destination(folder: Path) -> Destination:
    """A curated table with a name of its own under the folder."""
    return Destination(f"t_{uuid.uuid4().hex[:8]}", f"{folder}/table", f"{folder}/rejects", f"{folder}/log")
