"""Check that the documentation stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from tillbook.plans import all_queries


def test_every_query_is_listed_with_its_description():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    descriptions = {
        name: query.__doc__.splitlines()[0].replace("``", "`")
        for name, query in all_queries().items()
    }
    assert (
        dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", markdown, flags=re.MULTILINE))
        == descriptions
    )
