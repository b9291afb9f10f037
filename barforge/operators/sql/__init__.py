"""DuckDB SQL stating what some dashboard and loader queries return, over views
named after the tables. The tests compare the Spark jobs with them."""

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
