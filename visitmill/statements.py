"""What the jobs compute, stated a second time as DuckDB SQL over the input tables. The tests compare the two.

Each job's statement is ``sql/<job>.sql`` beside its code. The relations that many of them start from, such as typed
sessions, are defined once in ``plans/sql/relations`` and put in front of the statements that name them.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_PACKAGE = Path(__file__).parent
SQL_FOLDERS = (_PACKAGE / "plans" / "sql", _PACKAGE / "streaming" / "sql")
_RELATIONS = _PACKAGE / "plans" / "sql" / "relations"


def with_relations(query: str, folders: Iterable[Path] = (_RELATIONS,)) -> str:
    """Make ``query`` self-contained by defining the shared relations that it reads, directly or not."""
    shared = {
        path.stem: path.read_text()
        for folder in folders
        for path in sorted(folder.glob("*.sql"))
    }
    needed: dict[str, str] = {}

    def require(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if name in shared and name not in needed:
                require(shared[name])
                needed[name] = shared[name]

    require(query)
    definitions = ",\n".join(f"{name} AS (\n{text})" for name, text in needed.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query}\n)" if needed else query


def load_statements(folders: Iterable[Path] = SQL_FOLDERS) -> dict[str, str]:
    """The self-contained statements in ``folders``, by name."""
    folders = list(folders)
    relations = [_RELATIONS, *(folder / "relations" for folder in folders)]
    paths = (path for folder in folders for path in sorted(folder.glob("*.sql")))
    return {path.stem: with_relations(path.read_text(), relations) for path in paths}
