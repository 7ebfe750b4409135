"""Checks of required options, run before any I/O."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def require(options: Mapping[str, object], keys: Iterable[str], what: str) -> None:
    """Raise ``ValueError`` naming every required option that is missing or blank."""
    missing = [k for k in keys if options.get(k) in (None, "", [])]
    if missing:
        raise ValueError(f"{what}: missing required option(s): {', '.join(missing)}")


def require_any(options: Mapping[str, object], keys: Iterable[str], what: str) -> None:
    """Raise unless at least one of ``keys`` is given."""
    keys = list(keys)
    if not any(options.get(k) not in (None, "", []) for k in keys):
        raise ValueError(f"{what}: one of {', '.join(keys)} is required")
