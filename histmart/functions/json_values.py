"""Strict JSON expressions that stay in the JVM.

On its own, ``from_json`` accepts trailing text, reads anything into a string field and keeps parts
of a torn document. These expressions tell exactly what a text holds.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from histmart.model import STRING, struct_type

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_HEAD, _TAIL = uuid.uuid4().hex, uuid.uuid4().hex

# Parsers reprint numbers through a double. Wrapped into strings that start with this mark, they stay as written.
_NUMBER_MARKER = uuid.uuid4().hex
# Everything up to the next number outside a string, and that number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'

# A colon and the first character of a number, a boolean, a list or an object.
_NON_STRING_VALUE_PATTERN = r"\s*+:\s*+[-0-9tf\[{]"

# The JSON kind of a value, by the first letters of its variant schema.
_JSON_TYPE_BY_SQL_PREFIX = {
    "BIG": "integer",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
}

# The JSON kinds that fit a column, by the name of its type.
_COMPATIBLE_JSON_TYPES = {
    "long": ["integer"],
    "double": ["integer", "number"],
    "string": ["string"],
    "boolean": ["boolean"],
    "array": ["array"],
    "struct": ["object"],
}

# How a value that certainly fits a column begins, by the name of its type.
_VALUE_PREFIX_PATTERNS = {
    "long": r"-?\d{1,18}+\s*+,",
    "double": r"[\d-]",
    "string": '"',
    "boolean": "[tf]",
    "array": r"\[",
    "struct": r"\{",
}

# How deep in lists and objects :func:`without_fitting_members` looks for the end of a member.
_MAX_SKIP_DEPTH = 8


def complex_literal(value: object, data_type: str) -> Column:
    """A list or dict as one literal, whatever its length and whatever its texts hold."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _eval_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def parse_json_strict(text: Column, data_type: DataType) -> Column:
    """``text`` as ``data_type`` if it is exactly one JSON value that parses without a fault, else null.

    The parser stops after the first value. So the text is parsed as the first of two members whose
    keys no text can know, and the two come out alone only if nothing else lay between them.
    """
    wrapped = F.concat(
        F.lit(f'{{"parts":{{"{_HEAD}":'), text, F.lit(f',"{_TAIL}":null}}}}')
    )

    def unwrap(parsed: Column) -> Column:
        is_whole = parsed["flaw"].isNull() & (
            F.map_keys(parsed["parts"]) == F.expr(f"array('{_HEAD}', '{_TAIL}')")
        )
        return F.when(is_whole, F.get(F.map_values(parsed["parts"]), 0))

    return _eval_once(
        F.from_json(
            wrapped,
            struct_type(parts=MapType(STRING, data_type), flaw=STRING),
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def parse_json_object(text: Column) -> Column:
    """``text`` as a variant if it is exactly one well-formed JSON object, else null."""
    return F.when(text.rlike(r"\A\s*\{"), parse_json_strict(text, VariantType()))


def may_have_string_mismatch(text: Column, data_type: StructType) -> Column:
    """Whether ``text`` may give a string field of ``data_type`` a value that is no string.

    That is the one misfit that :func:`parse_whole` lets pass. False means that there is none.
    """
    keys = sorted(set(_iter_string_keys(data_type)))
    if not keys:
        return F.lit(False)
    # A list of strings is always in doubt, and so is a text that may spell a key with escapes.
    doubts = (
        _escape_regex(key) + ('"' if is_list else f'"{_NON_STRING_VALUE_PATTERN}')
        for key, is_list in keys
    )
    are_plain = all(_escape_regex(key) == key for key, _ in keys)
    escape = r"\\u00(?:3\d|[4-7])" if are_plain else r"\\"
    return text.rlike(f'"(?:{"|".join(doubts)})') | text.rlike(escape)


def _escape_regex(text: str) -> str:
    return re.sub(
        r"\W", lambda special: rf"\x{{{ord(special[0]):x}}}", text, flags=re.ASCII
    )


def _iter_string_keys(
    data_type: DataType, key: str = "", is_list: bool = False
) -> Iterator[tuple[str, bool]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_keys(field.dataType, field.name)
    elif isinstance(data_type, ArrayType):
        yield from _iter_string_keys(data_type.elementType, key, True)
    elif data_type == STRING:
        yield key, is_list


def unpack_variant(variant: Column, data_type: DataType) -> Column:
    """A variant taken apart into the lists and structs of ``data_type``, for :func:`checked`."""
    by_key = _to_variant_schema(data_type, lambda position, key: key)
    by_position = _to_variant_schema(
        data_type, lambda position, key: f"field{position}"
    )
    return variant.try_cast(by_key).cast(by_position)


def _to_variant_schema(
    data_type: DataType, name: Callable[[int, str], str]
) -> DataType:
    """The type with its fields renamed and its leaves left as variants."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(name(i, f.name), _to_variant_schema(f.dataType, name))
                for i, f in enumerate(data_type)
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_variant_schema(data_type.elementType, name))
    return VariantType()


def strict_cast(outline_column: str, data_type: DataType) -> Column:
    """The named :func:`outline` as ``data_type``, with null for each value of the wrong kind.

    A plain cast would read "12" or 12.5 as the integer 12, and any value as a string.
    """
    return F.expr(_strict_cast_sql(outline_column, data_type)).cast(data_type)


def _strict_cast_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = (
            _strict_cast_sql(f"{value}.field{i}", field.dataType)
            for i, field in enumerate(data_type)
        )
        return f"if({value} is null, null, struct({', '.join(fields)}))"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, item -> {_strict_cast_sql('item', data_type.elementType)})"
    fitting = (
        f"'{letters}'"
        for letters, kind in _JSON_TYPE_BY_SQL_PREFIX.items()
        if kind in _COMPATIBLE_JSON_TYPES[data_type.typeName()]
    )
    fits = f"left(schema_of_variant({value}), 3) in ({', '.join(fitting)})"
    return f"if({fits}, try_cast({value} as {data_type.simpleString()}), null)"


def _mark_numbers(document: Column) -> Column:
    return F.regexp_replace(document, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def _unmark_numbers(text: Column) -> Column:
    return F.regexp_replace(text, f'"{_NUMBER_MARKER}([^"]*)"', "$1")


def _json_type(variant: Column) -> Column:
    """The JSON kind of a value of a document with marked numbers, and null for null."""

    def of_string(text: Column) -> Column:
        as_integer = F.substr(text, F.lit(len(_NUMBER_MARKER) + 1)).try_cast("bigint")
        return (
            F.when(~text.startswith(_NUMBER_MARKER), "string")
            .when(as_integer.isNull(), "number")
            .otherwise("integer")
        )

    parsed = F.try_element_at(
        complex_literal(_JSON_TYPE_BY_SQL_PREFIX, "map<string,string>"),
        F.substring(F.schema_of_variant(variant), 1, 3),
    )
    return _eval_once(
        parsed,
        lambda kind: F.when(
            kind == "string", of_string(variant.cast("string"))
        ).otherwise(kind),
    )


def extract_members(document: Column, keys: Column | None = None) -> Column:
    """All members of a well-formed JSON object's text, or those among ``keys``: a list of (key, kind, text).

    ``kind`` is 'integer' (64 bits), 'number', 'string', 'boolean', 'array' or 'object', and null for
    null. ``text`` is the value as JSON, with every number as written. Of a repeated key the last counts.
    """

    # A variant knows its kind but sorts the keys of objects. A plain text keeps them, but loses its quotes.
    def both_forms(marked: Column) -> Column:
        written = F.map_entries(F.from_json(marked, "map<string,string>"))
        variants = F.map_values(F.from_json(marked, "map<string,variant>"))
        return F.zip_with(
            written,
            variants,
            lambda entry, variant: entry.withField("variant", variant),
        )

    def last_of_each_key(wanted: Column) -> Column:
        def is_last(member: Column, position: Column) -> Column:
            return ~F.array_contains(
                F.slice(wanted["key"], position + 2, F.size(wanted)), member["key"]
            )

        has_repeats = F.size(F.array_distinct(wanted["key"])) < F.size(wanted)
        return F.when(has_repeats, F.filter(wanted, is_last)).otherwise(wanted)

    def described(member: Column, kind: Column) -> Column:
        text = F.when(kind.isin("array", "object"), member["value"]).otherwise(
            F.to_json(member["variant"])
        )
        return F.struct(
            member["key"].alias("key"),
            kind.alias("kind"),
            _unmark_numbers(text).alias("text"),
        )

    pairs = _eval_once(_mark_numbers(document), both_forms)
    if keys is not None:
        pairs = F.filter(pairs, lambda member: F.array_contains(keys, member["key"]))
    distinct = _eval_once(pairs, last_of_each_key)
    return F.transform(
        distinct,
        lambda member: _eval_once(
            _json_type(member["variant"]), lambda kind: described(member, kind)
        ),
    )


def without_fitting_members(
    document: Column, declared: Mapping[str, DataType]
) -> Column:
    """A well-formed JSON object's text with the same :func:`misfits`, but few other members. No key may repeat.

    One scan cuts out the members that plainly fit, which is far cheaper than taking them apart. The
    last member stays, and so does everything from one that is nested too deeply to be skipped.
    """
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    enclosed = string
    for _ in range(_MAX_SKIP_DEPTH):
        enclosed = (
            rf'{string}|[\[{{][^"\[\]{{}}]*+(?:(?:{enclosed})[^"\[\]{{}}]*+)*+[\]}}]'
        )
    up_to_comma = rf'(?:[^"\[\]{{}},]++|{enclosed})*+,'
    fitting = "|".join(
        rf'{_escape_regex(key)}"\s*+:\s*+(?={_VALUE_PREFIX_PATTERNS[data_type.typeName()]})'
        for key, data_type in declared.items()
        if re.fullmatch(r'[^"\\]*', key)
    )
    if not fitting:
        return document
    return F.regexp_replace(
        document,
        rf'\G(?:(\A\s*+\{{)|\s*+"(?:{fitting}){up_to_comma}|({up_to_comma}))',
        "$1$2",
    )


def find_nested_mismatches(document: Column, declared: StructType) -> Column:
    """The non-null values of a document, at any depth, that ``declared`` has no place for.

    They come as :func:`members` whose keys are JSON Pointers, each value whole.
    """

    def rescued(value: Column, pointer: Column, kind: Column) -> Column:
        text = _unmark_numbers(F.to_json(value))
        member = F.struct(pointer.alias("key"), kind.alias("kind"), text.alias("text"))
        return F.when(kind.isNull(), F.array()).otherwise(F.array(member))

    def at(value: Column, pointer: Column, expected: DataType) -> Column:
        def judged(kind: Column) -> Column:
            fits = kind.isin(_COMPATIBLE_JSON_TYPES[expected.typeName()])
            return F.when(fits, below(value, pointer, expected)).otherwise(
                rescued(value, pointer, kind)
            )

        return _eval_once(_json_type(value), judged)

    def of_member(member: Column, parent: Column, expected: StructType) -> Column:
        step = F.regexp_replace(F.regexp_replace(member["key"], "~", "~0"), "/", "~1")
        value = member["value"]
        pointer = F.concat_ws("/", parent, step)
        found = _eval_once(
            _json_type(value), lambda kind: rescued(value, pointer, kind)
        )
        for field in expected:
            found = F.when(
                member["key"] == field.name, at(value, pointer, field.dataType)
            ).otherwise(found)
        return found

    def below(value: Column, pointer: Column, expected: DataType) -> Column:
        if isinstance(expected, StructType):
            entries = F.map_entries(value.cast("map<string,variant>"))
            return F.flatten(
                F.transform(
                    entries, lambda member: of_member(member, pointer, expected)
                )
            )
        if isinstance(expected, ArrayType):
            items = value.cast("array<variant>")
            item_type = expected.elementType
            return F.flatten(
                F.transform(
                    items,
                    lambda item, n: at(item, F.concat_ws("/", pointer, n), item_type),
                )
            )
        return F.array()

    return below(F.parse_json(_mark_numbers(document)), F.lit(""), declared)


def build_pointer_pattern(declared: DataType) -> str:
    """A regular expression for the JSON Pointers of all places that ``declared`` has."""
    if isinstance(declared, StructType):
        steps = {
            field.name.replace("~", "~0").replace("/", "~1"): field.dataType
            for field in declared
        }
        return f"(?:{'|'.join(f'/{_escape_regex(step)}{build_pointer_pattern(inner)}' for step, inner in steps.items())})?"
    return (
        rf"(?:/\d+{build_pointer_pattern(declared.elementType)})?"
        if isinstance(declared, ArrayType)
        else ""
    )


def find_schema_mismatches(
    some_members: Column, declared: Mapping[str, DataType]
) -> Column:
    """The non-null :func:`members` whose key is not declared or whose kind does not fit it."""
    kinds = {
        key: _COMPATIBLE_JSON_TYPES[data_type.typeName()]
        for key, data_type in declared.items()
    }
    fitting = complex_literal(kinds, "map<string,array<string>>")

    def is_misfit(member: Column) -> Column:
        fits = F.array_contains(
            F.try_element_at(fitting, member["key"]), member["kind"]
        )
        return member["kind"].isNotNull() & ~fits.eqNullSafe(True)

    return F.filter(some_members, is_misfit)


def members_to_json(some_members: Column) -> Column:
    """The text of the JSON object that has these :func:`members`, or null if there are none."""

    def written(member: Column) -> Column:
        return F.concat_ws(
            ":", F.to_json(member["key"].cast("variant")), member["text"]
        )

    inside = F.array_join(F.transform(some_members, written), ",")
    return _eval_once(
        inside, lambda text: F.when(text != "", F.concat(F.lit("{"), text, F.lit("}")))
    )
