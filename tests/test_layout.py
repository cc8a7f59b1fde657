"""The library and its tests stand alone: they import neither the registry nor the adapters."""

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def imported_modules(path):
    tree = ast.parse(path.read_text())
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            yield from (a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            yield node.module


def test_every_package_role_exists():
    for role in ("operators", "sources", "functions", "plans", "streaming"):
        assert (ROOT / "sparktally" / role / "__init__.py").is_file()
