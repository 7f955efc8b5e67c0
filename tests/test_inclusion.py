import datetime

from relscope.operators.inclusion import join_candidates


def test_candidates_match_a_comparison_of_all_columns(spark):
    long = "x" * 5000
    when = datetime.datetime(2024, 5, 1, 12)
    data = {
        "orders": ("id int, buyer long, note string, empty string, at timestamp", [(1, 7, "a", None, when), (2, 7, long, None, None), (3, 9, None, None, when)]),
        "buyers": ("id long, `na.me` string, rate double, at timestamp_ntz", [(7, "a", 1.0, when), (9, "A", 7.0, when), (8, long, 9.0, None)]),
        "texts": ("id string, value string", [("7", "a"), ("9", "a"), ("8", long), ("1", "A")]),
        "none": ("id int", []),
        "odd": ("flags array<int>", [([1],)]),
    }
    frames = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in data.items()}
    columns = {}
    for name, frame in frames.items():
        for place, field in enumerate(frame.schema):
            kind = {"int": "i", "bigint": "i", "string": "s", "timestamp": "t", "timestamp_ntz": "t"}.get(field.dataType.simpleString())
            if kind:
                columns[name, field.name] = kind, [row[place] for row in data[name][1]]
    expected = set()
    for a, (a_kind, a_cells) in columns.items():
        for b, (b_kind, b_cells) in columns.items():
            first, second = set(a_cells) - {None}, set(b_cells) - {None}
            if a[0] != b[0] and a_kind == b_kind and first and first <= second:
                key = None not in b_cells and len(b_cells) == len(second)
                expected.add((*a, *b, len(first), round(100 * len(first) / len(second), 6), key))
    found = {(*row[:5], round(row[5], 6), row[6]) for row in join_candidates(frames).collect()}
    assert found == expected
    assert ("orders", "buyer", "buyers", "id", 2, 66.666667, True) in found
    assert join_candidates({"odd": frames["odd"]}).count() == 0
