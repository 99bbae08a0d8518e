"""Validate JSON values against JSON Schemas supplied as column data, using only built-in Spark functions.

The keywords in ``VALIDATION_KEYWORD_TYPES`` are enforced at any depth. Constraints are never silently skipped: any
other constraint that applies to a value is reported as ``unsupported_keyword``, and an invalid schema as
``malformed_schema``.

Spark expressions cannot recurse, so a value is traversed breadth-first as a list of work *items*, each pairing a
nested value with a subschema. The combinators ``anyOf``, ``oneOf`` and ``not`` create one branch per subschema, which
is the *owner* of the violations found under it. Combinators are evaluated after the traversal, innermost first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    format_string,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    str_to_map,
    substring,
    to_json,
    transform,
    try_reflect,
    try_variant_get,
    when,
)

from claimgauge.llm.expressions import let, build_struct

# JSON type by the first character of the serialized value. Any other character indicates a number.
TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
ALL_JSON_TYPES = "object array string number boolean null"
# Supported validation keywords and the JSON types allowed for their values.
VALIDATION_KEYWORD_TYPES = {
    "type": "string array",
    "const": ALL_JSON_TYPES,
    "properties": "object",
    **dict.fromkeys(("enum", "required", "allOf", "anyOf", "oneOf"), "array"),
    **dict.fromkeys(
        ("minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum"), "number"
    ),
    **dict.fromkeys(("minLength", "maxLength", "minItems", "maxItems"), "number"),
    **dict.fromkeys(("pattern", "$ref"), "string"),
    **dict.fromkeys(("additionalProperties", "items", "not"), "object boolean"),
}
# Keywords that impose no constraints.
ANNOTATION_KEYWORDS = (
    *("$schema", "$id", "$comment", "$defs", "definitions"),
    *(
        "title",
        "description",
        "default",
        "examples",
        "format",
        "deprecated",
        "readOnly",
        "writeOnly",
    ),
)
COMBINATOR_KEYWORDS = ("anyOf", "oneOf", "not")
# Only violations with this owner are reported.
ROOT_OWNER = ""
VIOLATION_FIELDS = "owner: string, text: string"
COMBINATOR_FIELDS = f"name: string, keyword: string, options: int, {VIOLATION_FIELDS}"


def violations(value: Column, schema: Column) -> Column:
    """Validate a value against a schema, both variants, and return sorted ``path: keyword`` violations.

    A null schema is malformed. A ``$ref`` must point into the same schema, and ``pattern`` uses Java regex syntax.
    """

    def validate(root_item: Column) -> Column:
        def iterate(
            state: Column, bound: Column, step: Callable[[Column], Column]
        ) -> Column:
            iterations = sequence(lit(0), bound + 1)
            return aggregate(
                iterations,
                state,
                lambda acc, _: when(size(acc["open"]) > 0, step(acc)).otherwise(acc),
            )

        # Each nesting level of the value takes at most one step per object in the schema.
        max_depth = regexp_count(to_json(root_item["value"]), lit(r"[\[{]"))
        object_count = coalesce(
            regexp_count(to_json(root_item["schema"]), lit(r"\{")), lit(0)
        )
        initial_state = _build_state(
            array(root_item),
            _empty_struct_array(VIOLATION_FIELDS),
            _empty_struct_array(COMBINATOR_FIELDS),
            lit(0),
        )
        final_state = iterate(
            initial_state,
            max_depth,
            lambda state: iterate(
                state,
                object_count,
                lambda acc: _run_validation_step(acc, root_item["schema"]),
            ),
        )
        errors = let(
            final_state,
            lambda state: aggregate(
                reverse(state["choices"]), state["faults"], _evaluate_combinator
            ),
        )
        return sort_array(
            array_distinct(
                F.filter(errors, lambda error: error["owner"] == ROOT_OWNER)["text"]
            )
        )

    fields = {
        "path": lit("$"),
        "value": value,
        "schema": schema,
        "owner": lit(ROOT_OWNER),
        "refs": _empty_refs(),
    }
    return let(build_struct(**fields), validate)


def _empty_struct_array(fields: str) -> Column:
    return array().cast(f"array<struct<{fields}>>")


def _empty_refs() -> Column:
    return array().cast("array<string>")


def _build_state(
    items: Column, faults: Column, combinators: Column, steps: Column
) -> Column:
    return build_struct(open=items, faults=faults, choices=combinators, steps=steps)


def _replace_fields(item: Column, **fields: Column) -> Column:
    return build_struct(
        **(
            {name: item[name] for name in ("path", "value", "schema", "owner", "refs")}
            | fields
        )
    )


def _get_keyword(item: Column, keyword: str, data_type: str = "variant") -> Column:
    return try_variant_get(item["schema"], f"$['{keyword}']", data_type)


def _try_cast_variant(variant: Column, data_type: str) -> Column:
    return try_variant_get(variant, "$", data_type)


def _lookup(table: dict[str, str], key: Column) -> Column:
    return str_to_map(lit(",".join(map("=".join, table.items()))), lit(","), lit("="))[
        key
    ]


def _infer_json_type(text: Column) -> Column:
    return coalesce(_lookup(TYPE_BY_FIRST_CHAR, substring(text, 1, 1)), lit("number"))


def _run_validation_step(state: Column, root_schema: Column) -> Column:
    """Validate all pending items and enqueue their children."""

    def build_combinator_id(index: Column, keyword: str) -> Column:
        return concat_ws(" ", state["steps"], index, lit(keyword))

    def expand_item(item: Column, index: Column) -> Column:
        def build_branches(keyword: str) -> Column:
            return transform(
                _get_subschemas(item, keyword),
                lambda subschema, i: _replace_fields(
                    item,
                    schema=subschema,
                    owner=concat(build_combinator_id(index, keyword), i),
                ),
            )

        refs = array_append(item["refs"], _get_keyword(item, "$ref", "string"))
        ref_item = _replace_fields(
            item, schema=_resolve_ref(item, root_schema), refs=refs
        )
        all_of_items = transform(
            _get_keyword(item, "allOf", "array<variant>"),
            lambda subschema: _replace_fields(item, schema=subschema),
        )
        children = flatten(
            array_compact(
                array(
                    _get_child_items(item),
                    array(ref_item),
                    all_of_items,
                    *map(build_branches, COMBINATOR_KEYWORDS),
                )
            )
        )
        return F.filter(children, lambda child: child["schema"].isNotNull())

    def find_combinators(item: Column, index: Column) -> Column:
        def build_combinator(keyword: str) -> Column:
            branch_count = F.array_size(_get_subschemas(item, keyword))
            error = {
                "owner": item["owner"],
                "text": concat(item["path"], lit(f": {keyword}")),
            }
            return build_struct(
                name=build_combinator_id(index, keyword),
                keyword=lit(keyword),
                options=branch_count,
                **error,
            )

        return F.filter(
            array(*map(build_combinator, COMBINATOR_KEYWORDS)),
            lambda combinator: combinator["options"].isNotNull(),
        )

    def find_errors(item: Column) -> Column:
        def build_errors(suffixes: Column, owner: Column) -> Column:
            messages = transform(
                array_compact(suffixes), lambda suffix: concat(item["path"], suffix)
            )
            return transform(
                messages, lambda message: build_struct(owner=owner, text=message)
            )

        return concat(
            build_errors(_find_violations(item), item["owner"]),
            build_errors(_find_schema_errors(item, root_schema), lit(ROOT_OWNER)),
        )

    next_items, errors, combinators = (
        flatten(transform(state["open"], func))
        for func in (expand_item, find_errors, find_combinators)
    )
    return _build_state(
        next_items,
        concat(state["faults"], errors),
        concat(state["choices"], combinators),
        state["steps"] + 1,
    )


def _evaluate_combinator(faults: Column, choice: Column) -> Column:
    """Append the violation for combinator ``choice`` to ``faults`` unless the required number of branches pass."""
    branch_ids = transform(
        array_repeat(choice["name"], choice["options"]), lambda name, i: concat(name, i)
    )
    pass_count = size(array_except(branch_ids, faults["owner"]))
    keyword = choice["keyword"]
    is_valid = when(keyword == "anyOf", pass_count > 0).otherwise(
        pass_count == when(keyword == "oneOf", 1).otherwise(0)
    )
    error = build_struct(owner=choice["owner"], text=choice["text"])
    return when(is_valid, faults).otherwise(array_append(faults, error))


def _get_subschemas(item: Column, keyword: str) -> Column:
    if keyword == "not":
        return when(
            _get_keyword(item, keyword).isNotNull(), array(_get_keyword(item, keyword))
        )
    return _get_keyword(item, keyword, "array<variant>")


def _resolve_ref(item: Column, root_schema: Column) -> Column:
    """Resolve an item's ``$ref``. Returns null if it is unresolvable or cycles without descending into the value."""

    def descend(node: Column, token: Column) -> Column:
        key = replace(replace(token, lit("~1"), lit("/")), lit("~0"), lit("~"))
        element = get(_try_cast_variant(node, "array<variant>"), key.try_cast("int"))
        return coalesce(_try_cast_variant(node, "map<string,variant>")[key], element)

    ref = _get_keyword(item, "$ref", "string")
    is_unvisited_local_ref = ref.rlike("^#(/|$)") & ~array_contains(item["refs"], ref)
    return when(
        is_unvisited_local_ref,
        aggregate(regexp_extract_all(ref, lit("/([^/]*)")), root_schema, descend),
    )


def _get_child_items(item: Column) -> Column:
    """Return a value's properties or elements, each paired with the subschema that applies to it."""

    def build_child(path: Column, value: Column, schema: Column) -> Column:
        return _replace_fields(
            item, path=path, value=value, schema=schema, refs=_empty_refs()
        )

    def build_property_item(entry: Column) -> Column:
        declared_schema = _get_keyword(item, "properties", "map<string,variant>")[
            entry["key"]
        ]
        schema = coalesce(declared_schema, _get_keyword(item, "additionalProperties"))
        return build_child(
            concat(item["path"], lit("."), entry["key"]), entry["value"], schema
        )

    def build_element_item(value: Column, i: Column) -> Column:
        return build_child(
            format_string("%s[%d]", item["path"], i), value, _get_keyword(item, "items")
        )

    property_items = transform(
        map_entries(_try_cast_variant(item["value"], "map<string,variant>")),
        build_property_item,
    )
    return coalesce(
        property_items,
        transform(
            _try_cast_variant(item["value"], "array<variant>"), build_element_item
        ),
    )


def _get_valid_pattern(item: Column) -> Column:
    """Return the item's ``pattern`` if it compiles, otherwise null. Matching an invalid regex would fail the job."""
    pattern = _get_keyword(item, "pattern", "string")
    return when(
        pattern.isNotNull(),
        try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern),
    )


def _find_schema_errors(item: Column, root_schema: Column) -> Column:
    def check_keyword(entry: Column) -> Column:
        keyword = entry["key"]
        allowed_types = _lookup(VALIDATION_KEYWORD_TYPES, keyword)
        is_invalid = when(
            keyword == "$ref", _resolve_ref(item, root_schema).isNull()
        ).when(keyword == "pattern", _get_valid_pattern(item).isNull())
        return (
            when(keyword.isin(*ANNOTATION_KEYWORDS), None)
            .when(
                allowed_types.isNull(), concat(lit(": unsupported_keyword "), keyword)
            )
            .when(
                ~allowed_types.contains(_infer_json_type(to_json(entry["value"])))
                | is_invalid,
                ": malformed_schema",
            )
        )

    is_boolean = _infer_json_type(to_json(item["schema"])) == "boolean"
    keyword_errors = transform(
        map_entries(_try_cast_variant(item["schema"], "map<string,variant>")),
        check_keyword,
    )
    return coalesce(keyword_errors, array(when(~is_boolean, ": malformed_schema")))


def _find_violations(item: Column) -> Column:
    value = item["value"]

    def get_limit(keyword: str) -> Column:
        return _get_keyword(item, keyword, "double")

    def check_constraints(value_info: Column) -> Column:
        text, json_type, number, length, array_size = (
            value_info[name] for name in ("text", "kind", "number", "length", "items")
        )
        allowed_types = coalesce(
            _get_keyword(item, "type", "array<string>"),
            array(_get_keyword(item, "type", "string")),
        )
        is_integer = (number % 1).eqNullSafe(0)
        # A condition is null when its keyword is absent or does not apply to the value.
        failure_conditions = {
            "unexpected": ~_try_cast_variant(item["schema"], "boolean"),
            "type": ~exists(
                allowed_types,
                lambda name: (name == json_type) | ((name == "integer") & is_integer),
            ),
            "enum": ~exists(
                _get_keyword(item, "enum", "array<variant>"),
                lambda option: to_json(option) == text,
            ),
            "const": to_json(_get_keyword(item, "const")) != text,
            "pattern": when(
                json_type == "string",
                ~regexp_like(
                    _try_cast_variant(value, "string"), _get_valid_pattern(item)
                ),
            ),
            "minimum": number < get_limit("minimum"),
            "maximum": number > get_limit("maximum"),
            "exclusiveMinimum": number <= get_limit("exclusiveMinimum"),
            "exclusiveMaximum": number >= get_limit("exclusiveMaximum"),
            "minLength": length < get_limit("minLength"),
            "maxLength": length > get_limit("maxLength"),
            "minItems": array_size < get_limit("minItems"),
            "maxItems": array_size > get_limit("maxItems"),
        }
        return array(
            *(
                when(condition, lit(f": {name}"))
                for name, condition in failure_conditions.items()
            )
        )

    def describe_value(text: Column) -> Column:
        json_type = _infer_json_type(text)
        number = when(json_type == "number", _try_cast_variant(value, "double"))
        length = when(
            json_type == "string", F.length(_try_cast_variant(value, "string"))
        )
        array_size = when(
            json_type == "array", size(_try_cast_variant(value, "array<variant>"))
        )
        return build_struct(
            text=text, kind=json_type, number=number, length=length, items=array_size
        )

    present_keys = map_keys(_try_cast_variant(value, "map<string,variant>"))
    missing_keys = array_except(
        _get_keyword(item, "required", "array<string>"), present_keys
    )
    required_errors = transform(
        missing_keys, lambda name: concat(lit("."), name, lit(": required"))
    )
    return concat(
        let(let(to_json(value), describe_value), check_constraints),
        coalesce(required_errors, array()),
    )
