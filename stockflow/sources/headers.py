"""Locate columns in the headers of manually maintained files."""

from collections.abc import Hashable, Mapping, Sequence


def locate_columns(
    header: Mapping[Hashable, str], names: Sequence[str], aliases: Mapping[str, str]
) -> list[Hashable]:
    """Return the position of each column's first occurrence, matched by name or alias.

    Case and extra whitespace are ignored. Raises ``ValueError`` if any column is missing.
    """
    position_by_title = {
        _normalize_header(title): position
        for position, title in reversed(list(header.items()))
    }
    positions = [
        position_by_title.get(
            _normalize_header(name),
            position_by_title.get(_normalize_header(aliases.get(name, name))),
        )
        for name in names
    ]
    if missing := [
        name for name, position in zip(names, positions) if position is None
    ]:
        raise ValueError(
            f"The header {list(header.values())} lacks the columns {missing}"
        )
    return positions


def _normalize_header(title: str) -> str:
    return " ".join(title.casefold().split())
