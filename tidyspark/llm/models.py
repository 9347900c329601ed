"""Models that Python workers keep between batches."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_last: dict[str, Any] = {}


def loaded(build: Callable[[Any], Any], description: Hashable) -> Any:
    """``build(description)``, made once. A worker lives on from job to job, so it keeps only its last model."""
    if _last.get("made from") != (build, description):
        _last.clear()
        _last.update({"model": build(description), "made from": (build, description)})
    return _last["model"]
