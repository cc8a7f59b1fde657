"""Every table query against a DuckDB statement of the same result, on the small and odd tables."""

import inspect
import os

import pytest

from sparktally.plans import corpus, edge_files, item_streams, replays, social_graph
from tests.oracle import assert_same

MODULES = [social_graph, edge_files, corpus, item_streams, replays]
SQL_NAMES = {
    "count_sketch_stream_job": "COUNT_SKETCH_REPORT_SQL",
    "distinct_items_stream_job": "DISTINCT_ITEMS_STREAM_REPORT_SQL",
}


def pairs():
    out = []
    for module in MODULES:
        for name in dir(module):
            sql_name = name.upper() + "_SQL"
            for query, const in SQL_NAMES.items():
                if name == query:
                    sql_name = const
            fn = getattr(module, name)
            takes_tables = callable(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
            if takes_tables and hasattr(module, sql_name) and not name.startswith("_"):
                out.append((module.__name__.rsplit(".", 1)[1], name, sql_name))
    return out


CASES = pairs()


def test_every_module_has_statements():
    assert len(CASES) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,sql_name", CASES)
def test_query_matches_sql(spark, data_root, folder, module, name, sql_name):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        tables = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    mod = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}[module]
    assert_same(getattr(mod, name)(spark, tables), tables, getattr(mod, sql_name))
