import re
from pathlib import Path

from feedwarden.queries import get_all_queries


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^### (\w+)$", text, re.MULTILINE) == list(get_all_queries())
