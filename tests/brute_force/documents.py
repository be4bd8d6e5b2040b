"""Reference implementations of the jobs that read the ``json_files`` table."""

import json
from collections import defaultdict

from tests.support import read_table_rows

JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "list",
}


def flatten_json(value, path=()):
    if isinstance(value, dict):
        for key, child in value.items():
            yield from flatten_json(child, (*path, key))
    else:
        yield ".".join(path), value


def json_tree_to_csv_job(data_dir):
    """Yield one row per flattened field, with arrays as Python lists rather than JSON strings."""
    for row in read_table_rows(data_dir, "json_files"):
        try:
            document = json.loads(row["body"], parse_constant=int)
        except ValueError:
            continue
        records = document if isinstance(document, list) else [document]
        if row["file_path"].endswith(".json") and all(
            isinstance(r, dict) for r in records
        ):
            for record_no, record in enumerate(records, 1):
                for name, value in dict(flatten_json(record)).items():
                    json_type = JSON_TYPE_NAMES.get(type(value), "null")
                    yield (
                        row["file_path"],
                        record_no,
                        name,
                        json_type,
                        {"string": value, "boolean": str(value).lower()}.get(json_type),
                        float(value) if json_type == "number" else None,
                        value if json_type == "list" else None,
                    )


def json_field_census(data_dir):
    paths_by_field = defaultdict(list)
    for path, _, name, json_type, *_ in json_tree_to_csv_job(data_dir):
        paths_by_field[name, json_type].append(path)
    return [
        (*key, len(paths), len(set(paths))) for key, paths in paths_by_field.items()
    ]
