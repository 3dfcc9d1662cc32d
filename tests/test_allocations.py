"""Allocation choice and pointer parsing edge cases."""

import datetime as dt

from cloudtally.plans import allocations
from cloudtally.sources.tables import SOURCE_SCHEMAS


def _requests(spark, rows):
    schema = SOURCE_SCHEMAS["allocation_requests"]
    full = []
    for rid, project, modified in rows:
        values = {f.name: None for f in schema}
        values.update(id=rid, project_id=project, status="A", contact_email=f"c{rid}@x",
                      modified_time=modified, investigators=[])
        full.append(tuple(values[f.name] for f in schema))
    return spark.createDataFrame(full, schema)


def _projects(spark, rows):
    schema = SOURCE_SCHEMAS["projects"]
    return spark.createDataFrame([(pid, name, None, 1, "d", extra) for pid, name, extra in rows], schema)


def test_pointed_request_wins(spark):
    t = dt.datetime(2016, 1, 1)
    requests = _requests(spark, [(1, "uuid1", t), (2, "uuid2", t), (3, "uuid3", t),
                                 (4, "uuid3", t + dt.timedelta(days=1)), (5, None, t), (6, "", t)])
    projects = _projects(spark, [("uuid1", "p1", '{"allocation_id": 1}'),
                                 ("uuid2", "p2", '{"allocation_id": "2"}'),
                                 ("uuid3", "p3", '{"allocation_id":4}')])
    table = allocations.allocation_table(allocations.awarded_requests(requests),
                                         allocations.allocation_pointers(projects)).collect()
    assert len(table) == 5
    by_project = {r["project_id"]: r["id"] for r in table if r["project_id"]}
    assert by_project["uuid3"] == 4
    assert sum(1 for r in table if r["project_id"] is None) == 2


def test_pointer_forms(spark):
    projects = _projects(spark, [
        ("a", "x", '{"allocation_id": 12}'), ("b", "x", '{"allocation_id": "13"}'),
        ("c", "x", '{"allocation_id":14, "k": 1}'), ("d", "x", '{"allocation_id": 1'),
        ("e", "x", '{"allocation_id": 1.5}'), ("f", "x", '{"allocation_id": null}'),
        ("g", "pt-me", '{"allocation_id": 1}'), ("h", None, '{"allocation_id": 1}'),
        ("i", "x", '{"ALLOCATION_ID": 7}'), ("j", "PT-you", '{"allocation_id": 1}'),
        ("k", "x", '{"allocation_id": " 9"}'),
        ("l", "x", "{'allocation_id': 5}"), ("m", "x", '{"allocation_id": 5} xyz'),
        ("n", "x", '{"allocation_id": 5}, {"allocation_id": 6}'),
        ("o", "x", '{"allocation_id": 5}]'), ("p", "x", '{"allocation_id": 5}}'), ("q", "x", ' {"allocation_id": 5} '),
        ("r", "x", '{"allocation_id": 5}],[{"k": 1}'),
    ])
    got = {r["project_id"]: r["allocation_id"] for r in allocations.allocation_pointers(projects).collect()}
    assert got == {"a": 12, "b": 13, "c": 14, "d": None, "e": None, "f": None, "i": None, "k": None,
                   "l": None, "m": None, "n": None, "o": None, "p": None, "q": 5, "r": None}
