from __future__ import annotations

import pytest

from tillhouse.llm import links


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of rows each similarity search assigns to tiles."""
    row_counts, in_tiles = [], links.in_tiles

    def in_tiles_spy(members):
        row_counts.append(in_tiles(members).count())
        return in_tiles(members)

    monkeypatch.setattr(links, "in_tiles", in_tiles_spy)
    return row_counts
