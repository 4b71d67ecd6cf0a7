"""Small inputs with hand-computed expected results for each job. All people, companies and products are fictional."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Example:
    """A test case with the `expected` rows of a job run on `tables`, filtered by `where` and projected to `columns`."""

    job: str
    tables: dict
    expected: list[tuple]
    columns: str = "*"
    where: str = "true"
    parameters: dict = field(default_factory=dict)


def records(columns: str, *rows: tuple) -> list[dict]:
    """Build input rows as dicts containing only the whitespace-separated `columns`."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]
