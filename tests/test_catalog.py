"""Schema catalog parsing and derivation on a schema document made up for the tests."""

from __future__ import annotations

import pytest

from fleetgraph.plans import catalog

DOC = """# Test Fleet Schema

Intro text.

### Depot
Where trucks sleep.
More words.

---

| Field | Type | Description |
|---|---|---|
| depot_id | UUID (PK) | key |
| name | string | depot name |

### TruckUnit
| Type | Field | Description |
| uuid (pk) | truck_id | reordered headers |
| string (FK → Depot) | home_depot_id | arrow |
| int | year |
| float | odometer | extra | cells | cut |

### DriverHOSLog
| Field | Type | Description |
|---|---|---|
| hos_log_id | UUID (PK) | |
| depot_id | UUID (fk -> Depot) | ascii arrow |
| alt_depot_id | UUID (FK --> Depot) | long arrow |
| truck_id | UUID (FK => TruckUnit) | fat arrow |
| ghost_id | UUID (FK → Ghost) | unknown target |
| start_time | datetime | |
| codes | string[] | |

### Orphan
No table and no key.

### Dupe
| Field | Type | Description |
|---|---|---|
| dupe_id | UUID (PK) | |
| depot_id | UUID (FK → Depot) | |

### Dupe
| Field | Type | Description |
|---|---|---|
| dupe_id | UUID (PK) | |
| depot_id | UUID (FK → Depot) | repeated edge name |
"""


@pytest.fixture(scope="module")
def parsed(spark):
    docs = spark.createDataFrame([("d1", DOC), ("d2", "# Empty\\nnothing here")], "doc_id string, text string")
    parsed_docs = catalog.parse_documents(docs)
    entities = catalog.spec_entities(parsed_docs)
    fields = catalog.extract_spec_fields(parsed_docs)
    return docs, entities, fields


def test_entities_and_descriptions(parsed):
    _, entities, _ = parsed
    rows = [(r.entity_position, r.entity, r.description, r.title) for r in entities.orderBy("entity_position").collect()]
    assert [r[1] for r in rows] == ["Depot", "TruckUnit", "DriverHOSLog", "Orphan", "Dupe", "Dupe"]
    assert rows[0][2] == "Where trucks sleep. More words."
    assert rows[3][2] == "No table and no key."
    assert {r[3] for r in rows} == {"Test Fleet Schema"}


def test_fields_marks_and_positions(parsed):
    _, _, fields = parsed
    f = {(r.entity, r.name): r for r in fields.collect()}
    assert f[("Depot", "depot_id")].is_key and f[("Depot", "depot_id")].raw_type == "UUID"
    assert f[("TruckUnit", "truck_id")].is_key
    assert f[("TruckUnit", "home_depot_id")].fk_target == "Depot"
    assert f[("TruckUnit", "year")].description == ""
    assert f[("TruckUnit", "odometer")].position == 4
    for col in ("depot_id", "alt_depot_id"):
        assert f[("DriverHOSLog", col)].fk_target == "Depot"
    assert f[("DriverHOSLog", "truck_id")].fk_target == "TruckUnit"
    assert f[("DriverHOSLog", "ghost_id")].fk_target == "Ghost"
    assert not any(e == "Orphan" for e, _ in f)


def test_types(parsed):
    _, _, fields = parsed
    t = {(r.entity, r.name): (r.value_type, r.sql_type, r.spark_type) for r in catalog.normalize_types(fields).collect()}
    assert t[("DriverHOSLog", "start_time")] == ("DateTime", "TIMESTAMP", "timestamp")
    assert t[("TruckUnit", "year")] == ("BigInt", "BIGINT", "bigint")
    assert t[("TruckUnit", "odometer")] == ("Double", "DOUBLE", "double")
    assert t[("DriverHOSLog", "codes")] == ("String", "STRING", "array<string>")
    assert t[("Depot", "depot_id")] == ("String", "STRING", "string")


def test_entities_relationships_audit_summary(parsed):
    _, entities, fields = parsed
    derived = catalog.derive_entities(fields, entities, prefix="fx", table_overrides={"Depot": "depots_v2"},
                                      skip=["Dupe"])
    d = {r.entity: r for r in derived.collect()}
    assert "Dupe" not in d
    assert d["Depot"].table_name == "depots_v2"
    assert d["DriverHOSLog"].table_name == "fx_driver_hos_log"
    assert d["DriverHOSLog"].input_file == "driver_hos_logs.jsonl"
    assert d["TruckUnit"].key_columns == ["truck_id"]
    assert d["Orphan"].key_columns == [] and d["Orphan"].properties == []

    all_derived = catalog.derive_entities(fields, entities)
    rels = catalog.derive_relationships(fields, entities, all_derived)
    names = sorted(r.name for r in rels.collect())
    assert names == ["driver_hos_log_alt_depot", "driver_hos_log_depot", "driver_hos_log_truck",
                     "dupe_depot", "truck_unit_home_depot"]
    first_dupe = [r for r in rels.collect() if r.name == "dupe_depot"][0]
    assert first_dupe.context_table == "trk_dupe" and first_dupe.target_key_columns == ["depot_id"]

    audit = {(r.finding, r.subject) for r in catalog.audit_catalog(fields, entities, all_derived, rels).collect()}
    assert ("missing_key", "Orphan") in audit
    assert ("unknown_endpoint", "DriverHOSLog.ghost_id") in audit
    assert ("repeated_edge_name", "dupe_depot") in audit
    with pytest.raises(ValueError):
        catalog.audit_catalog(fields, entities, all_derived, rels, strict=True)

    s = {r.entity: r for r in catalog.summarize_catalog(fields, entities).collect()}
    assert s["DriverHOSLog"].field_count == 7 and s["DriverHOSLog"].fk_count == 4
    assert s["TruckUnit"].keys == "truck_id"
    assert s["Orphan"].field_count == 0


def test_snake_and_plural(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("DriverHOSLog",), ("MaintenanceEvent",), ("Terminal",), ("Category",), ("Box",)], "n string")
    got = [(r[0], r[1]) for r in df.select(catalog.snake_case(F.col("n")).alias("s"))
           .select("s", catalog.plural(F.col("s"))).collect()]
    assert got == [("driver_hos_log", "driver_hos_logs"), ("maintenance_event", "maintenance_events"),
                   ("terminal", "terminals"), ("category", "categories"), ("box", "boxes")]


def test_changes_between_versions(spark):
    def document(*rows):
        return "# Made up for the test\n### Truck\n| Type | Field |\n|---|---|\n" + "\n".join(f"| {t} | {f} |" for f, t in rows)

    first = document(("truck_id", "uuid (PK)"), ("make", "string"), ("home", "uuid (FK → Terminal)"), ("year", "INT"), ("make", "int"))
    second = document(("home", "UUID ( fk -->Depot )"), ("truck_id", "uuid (pk)"), ("make", "string (PK)"), ("vin", "string"), ("", "int"))
    rows = [("b.md", "s", 2, second), ("a.md", "s", 7, first), ("c.md", "s", 9, "no entities"), ("d.md", "t", 1, first)]
    files = spark.createDataFrame(rows, "file_name string, series string, version bigint, content string")
    fields = catalog.extract_spec_fields(catalog.parse_documents(files.selectExpr("file_name AS doc_id", "content AS text")))
    found = {(r.file_name, r.field): tuple(r)[3:] for r in catalog.schema_changes(files, fields).collect()}
    assert found == {
        ("a.md", "vin"): ("removed", "string", None, False, None, None, None),
        ("a.md", "year"): ("added", None, "int", None, False, None, None),
        ("a.md", "make"): ("altered", "string", "string", True, False, None, None),
        ("a.md", "home"): ("altered", "uuid", "uuid", False, False, "Depot", "Terminal"),
        ("c.md", "truck_id"): ("removed", "uuid", None, True, None, None, None),
        ("c.md", "make"): ("removed", "string", None, False, None, None, None),
        ("c.md", "home"): ("removed", "uuid", None, False, None, "Terminal", None),
        ("c.md", "year"): ("removed", "int", None, False, None, None, None)}
