"""Normalize prompt, instruction and message records with mixed layouts into canonical turns.

A record's *fingerprint* is a hash of its nested field paths. Each distinct fingerprint is matched
against the declared layouts once, and the result is joined back to the records. Each record has a
``conv_id`` and a variant ``record`` column, so tables with different schemas can be unioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    arrays_overlap,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    inline,
    lit,
    map_entries,
    raise_error,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from ledgerloom.llm.columns import NON_WHITESPACE, let, null_to_empty
from ledgerloom.operators.joins import salted_lookup


@dataclass(frozen=True)
class TurnMapping:
    """A mapping from record fields to one turn, or to one turn per element of the ``each`` array.

    The role is either constant or read from ``role_field`` and mapped through ``aliases``. The text
    is the non-empty ``fields`` joined by blank lines. An ``optional`` turn is dropped if empty.
    """

    fields: tuple[str, ...]
    role: str = ""
    role_field: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)
    each: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """A record format, identified by the field paths in ``requires``. Extra fields are ignored.

    Turn numbers start at 0, or at the value of the ``numbered_by`` field when a conversation spans
    multiple records.
    """

    name: str
    requires: tuple[str, ...]
    turns: tuple[TurnMapping, ...]
    numbered_by: str | None = None


_SYSTEM_TURN = TurnMapping(("system", "system_prompt"), "system", optional=True)
# Aliases that public datasets use for the user and assistant roles.
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _prompt_response_layout(
    prompt_field: str, response_field: str, *context_fields: str
) -> Layout:
    turns = (
        _SYSTEM_TURN,
        TurnMapping((prompt_field, *context_fields), "user"),
        TurnMapping((response_field,), "assistant"),
    )
    return Layout(
        f"{prompt_field}_{response_field}", (prompt_field, response_field), turns
    )


def _message_list_layout(list_field: str, role_field: str, text_field: str) -> Layout:
    turns = (
        _SYSTEM_TURN,
        TurnMapping(
            (text_field,), role_field=role_field, aliases=_ROLE_ALIASES, each=list_field
        ),
    )
    return Layout(
        f"{list_field}_{role_field}_{text_field}",
        (f"{list_field}[].{role_field}", f"{list_field}[].{text_field}"),
        turns,
    )


# If a record matches multiple layouts, the first takes precedence.
LAYOUTS = (
    _message_list_layout("messages", "role", "content"),
    _message_list_layout("conversation", "role", "content"),
    _message_list_layout("conversations", "from", "value"),
    Layout(
        "turn_row",
        ("turn", "role", "text"),
        (TurnMapping(("text",), role_field="role"),),
        "turn",
    ),
    _prompt_response_layout("instruction", "output", "input"),
    _prompt_response_layout("instruction", "response", "context"),
    _prompt_response_layout("prompt", "completion"),
    _prompt_response_layout("prompt", "response"),
    _prompt_response_layout("question", "answer", "context"),
    _prompt_response_layout("question", "response"),
)


def table_to_records(df: DataFrame) -> DataFrame:
    """Convert rows with a ``conv_id`` to variant records. Null columns are kept as fields."""
    fields = struct("*").cast(_to_variant_compatible_type(df.schema))
    return df.select("conv_id", to_variant_object(fields).alias("record"))


def json_to_records(df: DataFrame, json_col: str) -> DataFrame:
    """Parse a JSON column into records. Blank values become null; malformed JSON stays a string."""
    raw_text = when(col(json_col).rlike(NON_WHITESPACE), col(json_col).cast("variant"))
    return df.select(
        "conv_id", coalesce(try_parse_json(json_col), raw_text).alias("record")
    )


def profile_schemas(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return each ``fingerprint`` with its ``paths``, record ``count`` and ``layout``, if any."""
    layout_name = when(lit(False), "")
    for layout in layouts:
        missing_paths = array_except(lit(list(layout.requires)), "paths")
        layout_name = layout_name.when(size(missing_paths) == 0, layout.name)
    schemas_df = (
        records_df.select(_field_paths(layouts).alias("paths")).groupBy("paths").count()
    )
    return schemas_df.select(
        xxhash64("paths").alias("fingerprint"), "*", layout_name.alias("layout")
    )


def with_layout(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add each record's ``fingerprint`` and ``layout``. The layout is null if none matches."""
    fingerprint = xxhash64(_field_paths(layouts)).alias("fingerprint")
    fingerprinted_df = records_df.select("conv_id", "record", fingerprint)
    layout_lookup_df = profile_schemas(records_df, layouts).select(
        "fingerprint", "layout"
    )
    return salted_lookup(fingerprinted_df, layout_lookup_df, ["fingerprint"], "left")


def split_by_layout_match(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> tuple[DataFrame, DataFrame]:
    """Return the records that match a layout, and the unmatched records to quarantine."""
    labeled_df = with_layout(records_df, layouts)
    return labeled_df.filter(col("layout").isNotNull()), labeled_df.filter(
        col("layout").isNull()
    )


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode records into one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``.

    Null roles and text become empty strings; null turn numbers stay null. Duplicate records produce
    duplicate turns. Null records and records with a null or empty message list produce no turns.
    Other unmatched records fail the job to avoid silent data loss; see ``split_by_layout_match``.
    """
    record = col("record")
    turns = when(lit(False), array())
    for layout in layouts:
        turns = turns.when(
            col("layout") == layout.name, _convert_record(record, layout)
        )
    list_paths = sorted(
        {
            f"$.{mapping.each}"
            for layout in layouts
            for mapping in layout.turns
            if mapping.each
        }
    )
    json_values = (
        to_json(try_variant_get(record, path, "variant")) for path in ["$", *list_paths]
    )
    is_empty = record.isNull() | arrays_overlap(
        array(*json_values), lit(["null", "[]"])
    )
    error_message = format_string(
        "a record of conversation %s fits no layout", "conv_id"
    )
    turns = turns.when(is_empty, array()).otherwise(raise_error(error_message))
    return with_layout(records_df, layouts).select("conv_id", inline(turns))


def _to_variant_compatible_type(data_type: DataType) -> DataType:
    """Return a variant-compatible type by recursively replacing types with strings.

    Replaces map keys and every leaf type except numeric, boolean, binary and variant.
    """
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, _to_variant_compatible_type(f.dataType))
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_variant_compatible_type(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(StringType(), _to_variant_compatible_type(data_type.valueType))
    is_supported = isinstance(
        data_type, (NumericType, BooleanType, BinaryType, VariantType)
    )
    return data_type if is_supported else StringType()


def _field_paths(layouts: Sequence[Layout]) -> Column:
    """Collect a record's field paths breadth-first, to one level past the deepest required path."""
    max_depth = 2 + max(
        (path.count(".") for layout in layouts for path in layout.requires), default=0
    )

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_child_fields(parent: Column) -> Column:
        entries = map_entries(
            try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        children = transform(
            entries,
            lambda entry: make_node(concat(parent["path"], entry.key), entry.value),
        )
        return coalesce(children, array())

    def expand_field(node: Column) -> Column:
        array_prefix, object_prefix = (
            concat(node["path"], lit(sep)) for sep in ("[].", ".")
        )
        items = transform(
            _entries(node["value"], "$"), lambda item: make_node(array_prefix, item)
        )
        return concat(items, array(make_node(object_prefix, node["value"])))

    def traverse_level(state: Column, _: Column) -> Column:
        def build_next_state(fields: Column) -> Column:
            paths = concat(state["paths"], fields["path"]).alias("paths")
            return struct(
                paths, flatten(transform(fields, expand_field)).alias("holders")
            )

        return let(
            flatten(transform(state["holders"], get_child_fields)), build_next_state
        )

    initial_state = struct(
        array().cast("array<string>").alias("paths"),
        array(make_node(lit(""), col("record"))).alias("holders"),
    )
    final_state = aggregate(
        array_repeat(lit(0), max_depth), initial_state, traverse_level
    )
    return sort_array(array_distinct(final_state["paths"]))


def _entries(value: Column, path: str) -> Column:
    return coalesce(try_variant_get(value, path, "array<variant>"), array())


def _convert_record(record: Column, layout: Layout) -> Column:
    start_number = lit(0).cast("long")
    if layout.numbered_by:
        start_number = try_variant_get(record, f"$.{layout.numbered_by}", "long")

    def add_turn_number(turn: Column, index: Column) -> Column:
        fields = (turn[name].alias(name) for name in ("role", "text"))
        return struct((start_number + index).alias("turn"), *fields)

    return transform(
        concat(*(_extract_turns(record, mapping) for mapping in layout.turns)),
        add_turn_number,
    )


def _extract_turns(record: Column, mapping: TurnMapping) -> Column:
    def build_turn(source: Column) -> Column:
        role = lit(mapping.role)
        if mapping.role_field:
            role = null_to_empty(
                try_variant_get(source, f"$.{mapping.role_field}", "string")
            )
        alias_cases = (
            when(role == alias, name) for alias, name in mapping.aliases.items()
        )
        texts = array(*(_extract_text(source, f"$.{name}") for name in mapping.fields))
        text = array_join(array_remove(texts, ""), "\n\n")
        return struct(coalesce(*alias_cases, role).alias("role"), text.alias("text"))

    turns = transform(
        _entries(record, f"$.{mapping.each}") if mapping.each else array(record),
        build_turn,
    )
    return (
        F.filter(turns, lambda turn: turn["text"] != "") if mapping.optional else turns
    )


def _extract_text(source: Column, path: str) -> Column:
    """Extract a field's text. For an array, concatenate its string elements and ``text`` fields."""

    def extract_part_text(part: Column) -> Column:
        is_string = schema_of_variant(part) == "STRING"
        return try_variant_get(part, when(is_string, "$").otherwise("$.text"), "string")

    parts = transform(
        try_variant_get(source, path, "array<variant>"), extract_part_text
    )
    return coalesce(array_join(parts, ""), try_variant_get(source, path, "string"))
