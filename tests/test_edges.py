"""Edge-line validation and typed parsing."""

import pytest

from sparktally.sources.edges import ensure_all_valid, invalid_lines, parse_edge_lines, valid_edges

CASES = [
    ("1,2", (1, 2), None),
    ("1, 2", (1, 2), None),
    (" +3 , -4 ", (3, -4), None),
    ("5,5", (5, 5), None),
    ("1,2\r", (1, 2), None),
    ("\t7\t,\t8", (7, 8), None),
    ("-9223372036854775808,9223372036854775807", (-9223372036854775808, 9223372036854775807), None),
    ("", None, "empty"),
    ("   ", None, "empty"),
    ("# header", None, "comment"),
    ("1,", None, "not_integer"),
    ("1,2,3", None, "field_count"),
    ("1\t2", None, "field_count"),
    ("1;2", None, "field_count"),
    ("x,2", None, "not_integer"),
    ("n12,5", None, "not_integer"),
    ("1,2\r\r", None, "not_integer"),
    ("1 2,3", None, "not_integer"),
    ("9223372036854775808,1", None, "out_of_range"),
    ("1,-9223372036854775809", None, "out_of_range"),
]


@pytest.fixture()
def parsed(spark):
    rows = [(i, "g", "graphs/g/a.txt", i + 1, line) for i, (line, _, _) in enumerate(CASES)]
    lines = spark.createDataFrame(rows, "line_id bigint, dataset string, path string, line_no int, line string")
    return parse_edge_lines(lines)


def test_each_line(parsed):
    got = {r.line_id: r for r in parsed.collect()}
    for i, (line, edge, reason) in enumerate(CASES):
        row = got[i]
        assert row.reason == reason, line
        assert (None if row.u is None else (row.u, row.v)) == edge, line


def test_every_line_lands_in_exactly_one_output(parsed):
    ok = {r.line_id for r in valid_edges(parsed).collect()}
    bad = {r.line_id for r in invalid_lines(parsed).collect()}
    assert not ok & bad and ok | bad == set(range(len(CASES)))


def test_strict_mode_names_first_invalid_line(parsed):
    with pytest.raises(ValueError, match=r"graphs/g/a.txt:8 \(empty\)"):
        ensure_all_valid(parsed)


def test_read_edges_from_files(spark, scratch):
    import os
    folder = os.path.join(scratch, "edge-files")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "g.txt"), "w", newline="") as h:
        h.write("1,2\r\n2, 3\r\n3,1\r\n")
    from sparktally.sources.edges import read_edges
    assert sorted((r.u, r.v) for r in read_edges(spark, folder, "g").collect()) == [(1, 2), (2, 3), (3, 1)]
    with open(os.path.join(folder, "h.txt"), "w") as h:
        h.write("4,5\n\n")
    with pytest.raises(ValueError, match=r"h.txt:2 \(empty\)"):
        read_edges(spark, folder, "g")
