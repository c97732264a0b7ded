"""The `fields` array of a schema, as found in schema files and in every envelope."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    concat_ws,
    forall,
    lit,
    map_from_arrays,
    reverse,
    size,
    struct,
    transform,
    when,
)

from wardbeat.functions import strict_json as json

# VARIANT members tell an absent key from a null one. An element that is no object becomes null.
DEFINITIONS_TYPE = (
    "array<struct<field: variant, name: variant, type: variant, optional: variant>>"
)

# Declared types and the SQL types that they load as. All others load as strings.
SQL_TYPES = {
    "string": "string",
    "double": "double",
    "int": "int",
    "int32": "int",
    "int64": "bigint",
    "boolean": "boolean",
}


def is_object_array(definitions: Column) -> Column:
    """Whether there is an array, and it holds nothing but objects; never null."""
    return coalesce(
        forall(definitions, lambda definition: definition.isNotNull()), lit(False)
    )


def get_field_name(definition: Column) -> Column:
    """The string under `field`, else that under `name`; null for a nameless definition."""
    return coalesce(
        json.string_value(definition["field"]), json.string_value(definition["name"])
    )


def uses_name_key(definition: Column) -> Column:
    """Whether it has `name` in place of `field`, on which schema-reading sinks fail."""
    return definition["name"].isNotNull() & definition["field"].isNull()


def named_fields(definitions: Column) -> Column:
    """The name, type and optional flag of each definition that has a name, in order."""
    fields = transform(
        definitions,
        lambda definition: struct(
            get_field_name(definition).alias("name"),
            definition["type"].try_cast("string").alias("type"),
            json.boolean_value(definition["optional"])
            .eqNullSafe(True)
            .alias("optional"),
        ),
    )
    return F.filter(fields, lambda field: field["name"].isNotNull())


def declared_fields(definitions: Column) -> Column:
    """`named_fields` with only the last definition of a repeated name, in reverse order."""

    def first_of_each_name(fields: Column) -> Column:
        names = fields["name"]
        firsts = F.filter(
            fields,
            lambda field, index: array_position(names, field["name"]) == index + 1,
        )
        return when(size(array_distinct(names)) == size(fields), fields).otherwise(
            firsts
        )

    return transform(array(reverse(named_fields(definitions))), first_of_each_name)[0]


def row_schema(definitions: Column) -> Column:
    """The definitions as DDL, such as 'monitor_id string, sampling_rate int'."""
    sql_types = map_from_arrays(lit(list(SQL_TYPES)), lit(list(SQL_TYPES.values())))
    columns = transform(
        named_fields(definitions),
        lambda field: concat_ws(
            " ", field["name"], coalesce(sql_types[field["type"]], lit("string"))
        ),
    )
    return array_join(columns, ", ")


def signature(definitions: Column) -> Column:
    """Text that is equal for equal field lists, whatever their white space and key order."""

    def bare(value: Column) -> Column:
        return coalesce(
            json.string_value(value), json.boolean_value(value).cast("string"), lit("")
        )

    def text_of(definition: Column) -> Column:
        return concat_ws(
            ":",
            *[bare(definition[key]) for key in ("field", "name", "type", "optional")]
        )

    return array_join(transform(definitions, text_of), ",")
