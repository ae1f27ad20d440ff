"""Schema catalog: fields, entities and relationships parsed from Markdown schema documents.

Input is a corpus ``docs(doc_id, text)``.  Each document declares a title (the first ``#``
heading in its first 20 lines) and entities: a ``###`` heading of one capitalised identifier,
an optional description, then a pipe table with ``Field``, ``Type`` and ``Description``
columns.  A type cell may carry ``(PK)`` and ``(FK → Target)`` marks, in any letter case and with
any of the arrows in ``ARROWS``.

A document is parsed inside its own row with array functions, so parsing needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgraph.session import checkpoint_root

IDENTIFIER = "^[A-Z][A-Za-z0-9_]*$"
TITLE_LINES = 20
ARROWS = ("-->", "->", "=>", "→")

# Declared type (lower-cased first word) to value type; anything else is String.
VALUE_TYPES = {
    "string": "String", "uuid": "String",
    "int": "BigInt", "integer": "BigInt", "bigint": "BigInt", "long": "BigInt",
    "float": "Double", "double": "Double", "decimal": "Double", "numeric": "Double",
    "boolean": "Boolean", "bool": "Boolean",
    "date": "DateTime", "datetime": "DateTime", "timestamp": "DateTime",
    "string[]": "String", "int[]": "String",
}

# Value type to SQL column type; anything else is STRING.
SQL_TYPES = {
    "String": "STRING", "DateTime": "TIMESTAMP", "Date": "DATE", "BigInt": "BIGINT",
    "Int": "INT", "Double": "DOUBLE", "Boolean": "BOOLEAN", "Object": "STRING",
}

# Declared type to the Spark type of a typed table.
SPARK_TYPES = {
    "string": "string", "uuid": "string",
    "int": "bigint", "integer": "bigint", "bigint": "bigint", "long": "bigint",
    "float": "double", "double": "double", "decimal": "double", "numeric": "double",
    "boolean": "boolean", "bool": "boolean",
    "datetime": "timestamp", "timestamp": "timestamp", "date": "date",
    "string[]": "array<string>", "int[]": "array<bigint>",
}


def _lookup(mapping: Mapping[str, str], key: Column, default: str) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, key), F.lit(default))


def _override(mapping: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), key)


def snake_case(c: Column) -> Column:
    """``DriverHOSLog`` to ``driver_hos_log``: an acronym is one word."""
    acronym, word = "[A-Z]+(?![a-z])[a-z0-9]*", "[A-Z]?[a-z0-9]+"
    return F.lower(F.array_join(F.regexp_extract_all(c, F.lit(f"{acronym}|{word}"), F.lit(0)), "_"))


def plural(c: Column) -> Column:
    """Final ``y`` to ``ies``; ``s`` or ``x`` add ``es``; otherwise add ``s``."""
    return (F.when(c.endswith("y"), F.concat(F.regexp_replace(c, "y$", ""), F.lit("ies")))
            .when(c.endswith("s") | c.endswith("x"), F.concat(c, F.lit("es")))
            .otherwise(F.concat(c, F.lit("s"))))


def _after(text: Column, start: str) -> Column:
    """What follows ``start`` at the beginning of a text, trimmed; NULL if it begins otherwise."""
    return F.when(text.startswith(start), F.trim(F.substring(text, F.lit(len(start) + 1), F.length(text))))


def _entity_name(line: Column) -> Column:
    """The entity that a heading declares, or NULL."""
    name = _after(line, "###")
    return F.when(name.rlike(IDENTIFIER), name)


def _in_table(line: Column) -> Column:
    return line.startswith("|") & line.endswith("|") & (F.length(line) > 2)


def _cells(row: Column) -> Column:
    return F.transform(F.split(F.substring(row, F.lit(2), F.length(row) - 2), "[|]"), lambda x: F.trim(x))


def _from(array: Column, start: Column | int) -> Column:
    """The array without what lies before ``start`` (1-based)."""
    return F.slice(array, F.lit(start) if isinstance(start, int) else start, F.greatest(F.size(array), F.lit(1)))


def _before_first(array: Column, flags: Column, flag: bool) -> Column:
    """The array up to, and without, the first element that has the flag."""
    at = F.array_position(flags, flag)
    return F.when(at > 0, F.slice(array, F.lit(1), (at - 1).cast("int"))).otherwise(array)


def _field(header: Column, row: Column) -> Column:
    """One declared field: cells by header name, marks from the brackets in the type cell."""
    cells = _cells(row)

    def cell(name: str) -> Column:
        at = F.array_position(header, name).cast("int")
        return F.when(at > 0, F.coalesce(F.get(cells, at - 1), F.lit(""))).otherwise(F.lit(""))

    declared = cell("Type")
    parts = F.split(declared, "[(]")
    marks = F.transform(F.filter(_from(parts, 2), lambda x: x.contains(")")), lambda x: F.trim(F.substring_index(x, ")", 1)))

    def target(mark: Column) -> Column:
        link = F.when(F.upper(mark).startswith("FK"), F.trim(F.substring(mark, F.lit(3), F.length(mark))))
        name = F.coalesce(*(_after(link, arrow) for arrow in ARROWS))
        return F.when(name.rlike(IDENTIFIER), name)

    plain = F.trim(F.get(parts, F.lit(0)))
    return F.struct(
        cell("Field").alias("name"), F.when(plain != "", plain).otherwise(declared).alias("raw_type"),
        cell("Description").alias("description"), F.exists(marks, lambda m: F.upper(m) == "PK").alias("is_key"),
        F.get(F.filter(F.transform(marks, target), lambda t: t.isNotNull()), F.lit(0)).alias("fk_target"))


def parse_documents(docs: DataFrame) -> DataFrame:
    """One row per declared entity of each document, with its description and fields.

    An entity's part of the document runs to the next entity heading.  Its first table declares
    the fields; an entity without one has none.  A NULL text declares nothing.  The result is
    checkpointed, because every catalog job reads it several times.
    """
    checkpoint_root(docs.sparkSession)
    lines = F.transform(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(" \t\r")))
    heads = F.filter(F.transform("lines", lambda x, i: F.when(_entity_name(x).isNotNull(), i + 1)), lambda i: i.isNotNull())
    titles = F.filter(F.transform(F.slice("lines", 1, TITLE_LINES), lambda x: F.when(~x.startswith("##"), _after(x, "#"))),
                      lambda t: t != "")
    end = F.coalesce(F.get("heads", F.col("place") + 1), F.size("lines") + 1)
    parts = (docs.select("doc_id", lines.alias("lines")).withColumn("heads", heads)
             .select("doc_id", "lines", "heads", F.coalesce(F.get(titles, F.lit(0)), F.lit("")).alias("title"),
                     F.posexplode("heads").alias("place", "head"))
             .select("doc_id", "title", (F.col("place") + 1).alias("entity_position"),
                     _entity_name(F.get("lines", F.col("head") - 1)).alias("entity"),
                     F.slice("lines", F.col("head") + 1, end - F.col("head") - 1).alias("body")))
    intro = _before_first(F.col("body"), F.transform("body", _in_table), True)
    prose = F.filter(intro, lambda x: (x != "") & ~x.startswith("#") & ~x.startswith("---"))
    rest = _from(F.col("body"), F.size(intro) + 1)
    parts = parts.select("doc_id", "title", "entity_position", "entity", F.array_join(prose, " ").alias("description"),
                         _before_first(rest, F.transform(rest, _in_table), False).alias("table"))
    ruled = F.translate(F.get("table", F.lit(1)), "|-: ", "") == ""
    rows = _from(F.col("table"), F.when(ruled, F.lit(3)).otherwise(F.lit(2)))
    header = _cells(F.get("table", F.lit(0)))
    fields = F.filter(F.transform(rows, lambda row: _field(F.col("header"), row)), lambda f: f["name"] != "")
    return parts.withColumn("header", header).select(
        "doc_id", "title", "entity_position", "entity", "description", fields.alias("fields")).checkpoint()


def spec_entities(parsed: DataFrame) -> DataFrame:
    """One row per declared entity: document, title, order, name and description."""
    return parsed.select("doc_id", "title", "entity_position", "entity", "description")


def extract_spec_fields(parsed: DataFrame) -> DataFrame:
    """One row per declared field: entity, position, name, type, description, key and FK marks."""
    return (parsed.select("doc_id", "title", "entity_position", "entity",
                          F.posexplode("fields").alias("position", "f"))
            .select("doc_id", "title", "entity_position", "entity", (F.col("position") + 1).alias("position"),
                    "f.name", "f.raw_type", "f.description", "f.is_key", "f.fk_target"))


def normalize_types(fields: DataFrame) -> DataFrame:
    """Adds value type, SQL type and the Spark type of a typed table for each field."""
    word = F.regexp_extract(F.lower("raw_type"), r"[^\s,;]+", 0)
    value_type = _lookup(VALUE_TYPES, word, "String")
    return (fields.withColumn("value_type", value_type)
            .withColumn("sql_type", _lookup(SQL_TYPES, F.col("value_type"), "STRING"))
            .withColumn("spark_type", _lookup(SPARK_TYPES, word, "string")))


def derive_entities(fields: DataFrame, entities: DataFrame, prefix: str = "trk",
                    table_overrides: Mapping[str, str] | None = None,
                    file_overrides: Mapping[str, str] | None = None,
                    skip: Iterable[str] = ()) -> DataFrame:
    """One row per kept entity: table name, input file, key columns and ordered properties."""
    typed = normalize_types(fields)
    props = (typed.groupBy("doc_id", "entity_position")
             .agg(F.array_sort(F.collect_list(F.struct("position", "name", "value_type", "is_key"))).alias("p")))
    skip = list(skip)
    e = entities.where(~F.col("entity").isin(skip)) if skip else entities
    snake = snake_case(F.col("entity"))
    table = F.concat(F.lit(f"{prefix}_"), snake)
    if table_overrides:
        table = F.coalesce(_override(table_overrides, F.col("entity")), table)
    seed = F.concat(plural(snake), F.lit(".jsonl"))
    if file_overrides:
        seed = F.coalesce(_override(file_overrides, F.col("entity")), seed)
    empty = F.array().cast("array<struct<position:int,name:string,value_type:string,is_key:boolean>>")
    p = F.coalesce(F.col("p"), empty)
    return (e.join(props, ["doc_id", "entity_position"], "left")
            .select("doc_id", "entity_position", "entity", table.alias("table_name"), seed.alias("input_file"),
                    F.transform(F.filter(p, lambda x: x["is_key"]), lambda x: x["name"]).alias("key_columns"),
                    F.transform(p, lambda x: F.struct(x["name"].alias("name"), x["value_type"].alias("value_type")))
                    .alias("properties")))


def _fk_candidates(fields: DataFrame, entities: DataFrame) -> DataFrame:
    fks = fields.where(F.col("fk_target").isNotNull()).select(
        "doc_id", F.col("entity_position").alias("src_pos"), F.col("entity").alias("source"),
        F.col("position").alias("field_position"), F.col("name").alias("fk_column"), F.col("fk_target").alias("target"))
    # A target resolves to the first entity of that exact name in the same document.
    targets = entities.groupBy("doc_id", F.col("entity").alias("target")).agg(F.min("entity_position").alias("tgt_pos"))
    return fks.join(targets, ["doc_id", "target"], "left")


def derive_relationships(fields: DataFrame, entities: DataFrame, derived: DataFrame,
                         skip: Iterable[str] = ()) -> DataFrame:
    """One row per resolvable foreign key; of repeated names the first declared wins."""
    skip = list(skip)
    c = _fk_candidates(fields, entities).where(F.col("tgt_pos").isNotNull())
    if skip:
        c = c.where(~F.col("source").isin(skip) & ~F.col("target").isin(skip))
    name = F.concat(snake_case(F.col("source")), F.lit("_"), F.regexp_replace("fk_column", "_id$", ""))
    c = c.withColumn("name", name)
    w = Window.partitionBy("doc_id", "name").orderBy("src_pos", "field_position")
    c = c.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    src = derived.select("doc_id", F.col("entity_position").alias("src_pos"), F.col("table_name").alias("context_table"),
                         F.col("key_columns").alias("source_key_columns"))
    return (c.join(src, ["doc_id", "src_pos"])
            .select("doc_id", "name", "source", "target", F.col("source").alias("context_entity"),
                    "context_table", "source_key_columns", F.array("fk_column").alias("target_key_columns")))


def audit_catalog(fields: DataFrame, entities: DataFrame, derived: DataFrame, relationships: DataFrame,
                  skip: Iterable[str] = (), strict: bool = False) -> DataFrame:
    """Catalog defects, one row per finding: document, finding, subject and detail.

    missing_key, key_not_property, unknown_endpoint, skipped_endpoint, repeated_edge_name,
    unknown_context and key_arity_mismatch.  With ``strict`` any finding raises.
    """
    skip = list(skip)
    out = []
    out.append(derived.where(F.size("key_columns") == 0)
               .select("doc_id", F.lit("missing_key").alias("finding"), F.col("entity").alias("subject"),
                       F.lit("no field is marked (PK)").alias("detail")))
    prop_names = F.transform("properties", lambda p: p["name"])
    out.append(derived.select("doc_id", "entity", F.explode("key_columns").alias("k"), prop_names.alias("names"))
               .where(~F.array_contains("names", F.col("k")))
               .select("doc_id", F.lit("key_not_property").alias("finding"), F.col("entity").alias("subject"),
                       F.concat(F.lit("key "), F.col("k")).alias("detail")))
    cand = _fk_candidates(fields, entities)
    subject = F.concat(F.col("source"), F.lit("."), F.col("fk_column"))
    out.append(cand.where(F.col("tgt_pos").isNull())
               .select("doc_id", F.lit("unknown_endpoint").alias("finding"), subject.alias("subject"),
                       F.concat(F.lit("no entity named "), F.col("target")).alias("detail")))
    if skip:
        out.append(cand.where(F.col("tgt_pos").isNotNull()
                              & (F.col("source").isin(skip) | F.col("target").isin(skip)))
                   .select("doc_id", F.lit("skipped_endpoint").alias("finding"), subject.alias("subject"),
                           F.lit("an endpoint entity is skipped").alias("detail")))
    kept = cand.where(F.col("tgt_pos").isNotNull())
    if skip:
        kept = kept.where(~F.col("source").isin(skip) & ~F.col("target").isin(skip))
    names = kept.withColumn("name", F.concat(snake_case(F.col("source")), F.lit("_"),
                                             F.regexp_replace("fk_column", "_id$", "")))
    out.append(names.groupBy("doc_id", "name").agg(F.count("*").alias("n")).where(F.col("n") > 1)
               .select("doc_id", F.lit("repeated_edge_name").alias("finding"), F.col("name").alias("subject"),
                       F.concat(F.col("n").cast("string"), F.lit(" foreign keys share the name; the first is kept"))
                       .alias("detail")))
    tables = derived.select("doc_id", F.col("table_name").alias("context_table"))
    out.append(relationships.join(tables, ["doc_id", "context_table"], "left_anti")
               .select("doc_id", F.lit("unknown_context").alias("finding"), F.col("name").alias("subject"),
                       F.concat(F.lit("no table "), F.col("context_table")).alias("detail")))
    tgt_keys = derived.select("doc_id", F.col("entity").alias("target"), F.col("key_columns").alias("tk"))
    out.append(relationships.join(tgt_keys, ["doc_id", "target"])
               .where(F.size("tk") != F.size("target_key_columns"))
               .select("doc_id", F.lit("key_arity_mismatch").alias("finding"), F.col("name").alias("subject"),
                       F.concat(F.lit("target key has "), F.size("tk").cast("string"),
                                F.lit(" columns, foreign key has "), F.size("target_key_columns").cast("string"))
                       .alias("detail")))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    if strict and not result.isEmpty():
        raise ValueError("catalog audit found defects")
    return result


def summarize_catalog(fields: DataFrame, entities: DataFrame) -> DataFrame:
    """Per entity: field count, key list, foreign-key count and joined property names."""
    per = (fields.groupBy("doc_id", "entity_position")
           .agg(F.count("*").alias("field_count"),
                F.array_sort(F.collect_list(F.struct("position", "name", "is_key", "fk_target"))).alias("f")))
    f = F.coalesce(F.col("f"), F.array().cast("array<struct<position:int,name:string,is_key:boolean,fk_target:string>>"))
    return (entities.join(per, ["doc_id", "entity_position"], "left")
            .select("doc_id", "entity_position", "entity",
                    F.coalesce("field_count", F.lit(0)).cast("bigint").alias("field_count"),
                    F.array_join(F.transform(F.filter(f, lambda x: x["is_key"]), lambda x: x["name"]), ",").alias("keys"),
                    F.size(F.filter(f, lambda x: x["fk_target"].isNotNull())).alias("fk_count"),
                    F.array_join(F.transform(f, lambda x: x["name"]), ", ").alias("properties")))


def schema_changes(files: DataFrame, fields: DataFrame) -> DataFrame:
    """What changed between successive versions of each schema document, one row per field.

    ``files`` has ``file_name``, ``series`` and ``version``; ``fields`` are those of
    :func:`extract_spec_fields` with the file name as ``doc_id``.  A file is compared with the one
    before it in its series.  A field is ``added``, ``removed``, or ``altered`` when its type, key mark
    or target differs; order doesn't matter.  Of a repeated field the first counts.
    """
    previous = F.lag("file_name").over(Window.partitionBy("series").orderBy("version", "file_name"))
    pairs = files.select("file_name", previous.alias("previous")).where("previous is not null")
    declared = (fields.groupBy("doc_id", "entity", F.col("name").alias("field"))
                .agg(F.min_by(F.struct(F.lower(F.trim(F.substring_index("raw_type", "(", 1))).alias("type"), F.col("is_key").alias("key"),
                                       F.col("fk_target").alias("target")), F.struct("entity_position", "position")).alias("d")))
    key = ["file_name", "entity", "field"]
    new = declared.join(pairs, declared.doc_id == pairs.file_name).select(*key, F.col("d").alias("new"))
    old = declared.join(pairs, declared.doc_id == pairs.previous).select(*key, F.col("d").alias("old"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("altered")
    return (new.join(old, key, "full").where(~F.col("new").eqNullSafe(F.col("old")))
            .select(*key, change.alias("change"), *(F.col(f"{side}.{part}").alias(f"{side}_{part}")
                                                   for part in ("type", "key", "target") for side in ("old", "new"))))
