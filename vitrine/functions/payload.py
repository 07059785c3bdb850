"""Payload text and JSON decoding of a topic record's value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from collections.abc import Sequence

from pyspark.sql.types import StructType

from vitrine.schema import EVENT_FIELDS, EVENT_SCHEMA

# Fields that validation reads; every parse includes them.
VALIDATION_FIELDS = ("id", "time_stamp")

# time_stamp values outside [0, this) are not believable epoch seconds
# (this bound is 2100-01-01T00:00:00Z).
MAX_EPOCH_SECONDS = 4102444800


def payload_text(value: Column) -> Column:
    """The payload bytes read as UTF-8 text, unchanged; NULL stays NULL."""
    return value.cast("string")


def event_schema(fields: Sequence[str] = EVENT_FIELDS) -> StructType:
    """The fixed event schema cut down to `fields` plus the validation fields."""
    wanted = set(fields) | set(VALIDATION_FIELDS)
    return StructType([f for f in EVENT_SCHEMA.fields if f.name in wanted])


# Spark's parser would also take single quotes and NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The key put behind a text to see where its first value ends.
END_KEY = "~end~"

# What Spark writes anew when a number becomes text: fractions, exponents, long numbers and -0.
REWRITTEN_NUMBER = r"[:\[,]\s*(?:-?[0-9]+[.eE]|-?[0-9]{18}|-0)"

# The same after a quoted key or in a list: colons inside addresses and times start no number.
# It takes longer to search for, so only texts with the simpler pattern are searched.
PLACED_NUMBER = REWRITTEN_NUMBER.replace(r"[:\[,]", r'(?:"\s*:|[\[,])', 1)

# What a number looks like after it was written anew. Texts without such a value need no search.
NEW_NUMBER = r"^(?:0|-?[0-9]{18,}|-?[0-9]+(?:\.[0-9]+)?(?:E[+-]?[0-9]+)?)$"

# A number outside quotes, after all that stands between it and the number before.
BARE_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def is_single_value(text: Column) -> Column:
    """True when nothing follows the first JSON value of the text.

    Spark's parser ignores what follows. The text becomes the value of one key, and
    a second key is put behind it: if anything else follows the value, these two are
    not the keys of the whole. Texts that could name the second key themselves, also
    by escaped characters, are read twice instead: between brackets, they must be an
    array of one element, which surplus braces break; between braces, the value of
    one key, which surplus brackets break.
    """
    keys = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit(f',"{END_KEY}":0}}')))
    in_brackets = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_braces = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    names_end = text.contains(END_KEY) | text.contains("\\u00")
    return F.when(names_end, in_brackets & in_braces).otherwise(keys == F.array(F.lit("v"), F.lit(END_KEY)))


def has_rewritten_number(text: Column) -> Column:
    """True where a number may not keep its text when Spark reads it as a string."""
    return text.rlike(REWRITTEN_NUMBER) & text.rlike(PLACED_NUMBER)


def _is_new_number(value: Column) -> Column:
    """True when the string looks like a number that was written anew; comparisons spare most strings the search."""
    starts_as_number = (value >= "-") & (value < ":")
    unusual = (value == "0") | value.contains(".") | value.contains("E") | (F.length(value) >= 18)
    return F.coalesce(starts_as_number & unusual & value.rlike(NEW_NUMBER), F.lit(False))


def _may_hold_new_number(event: Column, schema: StructType) -> Column:
    """False when no string of the parsed event looks like a number that was written anew."""
    found = F.lit(False)
    for name in schema.names:
        if name == "option":
            in_map = F.exists(event[name], lambda option: F.exists(F.map_values(option), _is_new_number))
            found = found | F.coalesce(in_map, event[name].isNotNull())
        elif name != "time_stamp":
            found = found | _is_new_number(event[name])
    return found


def _with_exact_numbers(parsed: Column, text: Column, schema: StructType) -> Column:
    """The parsed event whose string fields hold numbers digit by digit, as they were sent.

    The second reading of the text is an array element, so it is parsed once and
    not again for every field.
    """
    quoted = F.from_json(F.regexp_replace(text, BARE_NUMBER, '$1"$2"'), schema, STRICT)

    def exact(one: Column, other: Column) -> Column:
        return F.when(one.rlike("^-?[0-9]"), other).otherwise(one)

    def event(reading: Column) -> Column:
        def field(name: str) -> Column:
            one, other = parsed[name], reading[name]
            if name == "time_stamp":
                return one
            if name == "option":
                return F.zip_with(one, other, lambda a, b: F.map_zip_with(a, b, lambda _, x, y: exact(x, y)))
            return exact(one, other)

        return F.struct(*[field(name).alias(name) for name in schema.names])

    return F.transform(F.array(quoted), event)[0]


def parse_event(text: Column, fields: Sequence[str] = EVENT_FIELDS) -> Column:
    """Parse event JSON against the fixed schema, materializing only `fields`.

    Parsing is permissive: a field whose value does not fit its type is NULL
    while the others survive, and invalid or non-object JSON gives NULL fields.
    A number in a string field keeps its text. A field's value never depends on
    which other fields are parsed, so a job that reads a few fields parses only
    those.
    """
    schema = event_schema(fields)
    read = F.from_json(text, schema, STRICT)

    def exact(parsed: Column) -> Column:
        rewritten = _may_hold_new_number(parsed, schema) & has_rewritten_number(text)
        return F.when(rewritten, _with_exact_numbers(parsed, text, schema)).otherwise(parsed)

    # As an array element the event is parsed once, however often its fields are read.
    if "api_version" in schema.names:
        # Versions look like fractions, so every text has to be searched.
        kept = F.transform(F.array(read), lambda parsed: _with_exact_numbers(parsed, text, schema))[0]
        event = F.when(has_rewritten_number(text), kept).otherwise(read)
    else:
        event = F.transform(F.array(read), exact)[0]
    return F.when(is_single_value(text), event)


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object."""
    corrupt = F.from_json(text, "_corrupt string", {"columnNameOfCorruptRecord": "_corrupt"} | STRICT)["_corrupt"]
    return F.json_object_keys(text).isNotNull() & corrupt.isNull()


def reject_reason(event: Column, text: Column) -> Column:
    """Why a decoded record cannot be counted as an event, or NULL when it can.

    The first reason that applies wins: 'unparseable', 'missing_id',
    'bad_time_stamp'. The object check parses the text a second time, so it
    only runs for records that already lack an id.
    """
    event_id = event.getField("id")
    stamp = event.getField("time_stamp")
    id_missing = event_id.isNull() | (event_id == "")
    return (
        F.when(text.isNull() | (text == "") | event.isNull(), F.lit("unparseable"))
        .when(
            id_missing,
            F.when(is_json_object(text), F.lit("missing_id")).otherwise(
                F.lit("unparseable")
            ),
        )
        .when(
            stamp.isNull() | (stamp < 0) | (stamp >= MAX_EPOCH_SECONDS),
            F.lit("bad_time_stamp"),
        )
    )
