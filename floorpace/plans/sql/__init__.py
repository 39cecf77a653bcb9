"""Reference SQL for the jobs, used to test them against an independent engine.

Each ``<name>.sql`` file is one query over the input tables (registered as
views under their own names) and over other files of this folder, which it
names as relations. ``statement(name)`` returns a self-contained query by
prefixing the files it depends on as common table expressions.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

HERE = Path(__file__).parent


def _files(dirs: tuple) -> dict[str, Path]:
    found: dict[str, Path] = {}
    for d in (HERE, *map(Path, dirs)):
        for p in sorted(d.glob("*.sql")):
            found.setdefault(p.stem, p)
    return found


@lru_cache(maxsize=None)
def _text(path: Path) -> str:
    return path.read_text().strip().rstrip(";")


def names(dirs: tuple = ()) -> list[str]:
    return sorted(_files(dirs))


def statement(name: str, dirs: tuple = ()) -> str:
    """The self-contained SQL of one file, its dependencies inlined as CTEs.

    ``dirs`` adds folders searched after this one, for queries kept elsewhere.
    """
    files = _files(tuple(str(d) for d in dirs))

    def deps(n: str) -> list[str]:
        body = re.sub(r"--[^\n]*", "", _text(files[n]))
        return [m for m in files if m != n and re.search(rf"\b{m}\b", body)]

    order: list[str] = []

    def visit(n: str, path: tuple) -> None:
        if n in order:
            return
        if n in path:
            raise ValueError(f"cyclic SQL dependency through {n}")
        for d in deps(n):
            visit(d, path + (n,))
        order.append(n)

    visit(name, ())
    ctes = [f"{d} AS (\n{_text(files[d])}\n)" for d in order[:-1]]
    main = f"SELECT * FROM (\n{_text(files[name])}\n)"
    return ("WITH " + ",\n".join(ctes) + "\n" if ctes else "") + main
