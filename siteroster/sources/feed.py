"""Read and validate captures from a JSON Lines feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroster.functions.times import parse_instant
from siteroster.sources.tables import read_parquet

_FIELDS = ("page_id", "url", "html", "final_url", "fetched_at")
_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}
_STRICT_JSON_ANY_DEPTH_OPTIONS = _STRICT_JSON_OPTIONS | {"maxNestingDepth": _UNLIMITED}
# Well below Spark's size limit for a variant.
_LARGE_LINE_THRESHOLD_BYTES = 8 << 20
# Match the body of a valid JSON string too long to be a known key or timestamp, and of any string.
_LONG_STRING_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4}){64,}+'
_ANY_STRING_PATTERN = r'(?:[^"\\]++|\\.)*+'


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read ``origin, line_id, json_text`` from JSON Lines files or a ``.parquet`` table of lines.

    For files, ``origin`` identifies the file and block containing the line. Sorting by ``origin``
    and then ``line_id`` restores file order.
    """
    if path.rstrip("/").endswith(".parquet"):
        lines = read_parquet(spark, path, "capture_feed")
        return lines.select(F.lit(None).cast("string").alias("origin"), "*")
    origin = F.format_string(
        "%s@%019d", "_metadata.file_path", "_metadata.file_block_start"
    )
    return spark.read.text(path, lineSep="\n").select(
        origin.alias("origin"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("json_text"),
    )


def parse_feed(lines: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag and the typed capture columns, which are null for rejected lines.

    A line is accepted if it is exactly one strict JSON object with an integer ``page_id`` and a
    string ``url``, and its optional ``html``, ``final_url`` and ``fetched_at`` are well-formed.
    Only rejected lines keep their ``json_text``.
    """
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the
    # line in an array followed by a sentinel derived from its hash, and check the second element.
    sentinel = F.xxhash64("json_text").cast("string")
    wrapped_json = F.concat(
        F.lit("["), "json_text", F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    is_single_value = F.get("_values", 1)["_seal"] == sentinel
    # Parse each field as a variant first to preserve its JSON type. Parsed as strings, the
    # number 5 and the string "5" would be indistinguishable.
    is_within_size_limit = F.octet_length("json_text") <= _LARGE_LINE_THRESHOLD_BYTES
    first_pass = F.when(
        is_within_size_limit,
        F.from_json(wrapped_json, _records_schema("variant"), _STRICT_JSON_OPTIONS),
    )
    # A line that fails the first pass may only have exceeded a limit, so retry it without limits.
    is_parseable = F.isnull("_texts._refused")
    steps = (
        ("_values", first_pass),
        (
            "_texts",
            F.when(is_single_value, None).otherwise(_parse_as_strings(wrapped_json)),
        ),
        (
            "_values",
            F.when(is_single_value, F.col("_values")).when(
                is_parseable, _parse_as_variants(wrapped_json)
            ),
        ),
    )
    parsed = lines
    for name, value in steps:
        # explode() stops the optimizer from inlining the parse into every downstream filter.
        parsed = parsed.withColumn(name, F.explode(F.array(value)))

    variant_record = F.get("_values", 0)
    string_record = F.get("_texts.records", 0)
    fields = {
        "page_id": variant_record["page_id"].try_cast("bigint"),
        **{
            name: F.coalesce(string_record[name], variant_record[name].cast("string"))
            for name in ("url", "html", "final_url")
        },
        "fetched_at": parse_instant(variant_record["fetched_at"].cast("string")),
    }

    def json_type(name: str) -> Column:
        return F.coalesce(F.schema_of_variant(variant_record[name]), F.lit("VOID"))

    is_valid = (
        F.is_valid_utf8("json_text")
        & is_single_value
        & (json_type("page_id") == "BIGINT")
        & (json_type("url") == "STRING")
        & json_type("html").isin("STRING", "VOID")
        & json_type("final_url").isin("STRING", "VOID")
        & ((json_type("fetched_at") == "VOID") | fields["fetched_at"].isNotNull())
    )
    typed_columns = [
        F.when(F.col("accepted"), value).alias(name) for name, value in fields.items()
    ]
    validated = parsed.withColumn("accepted", F.coalesce(is_valid, F.lit(False)))
    raw_text = F.when(~F.col("accepted"), F.col("json_text"))
    return validated.select(*lines.columns, "accepted", *typed_columns).withColumn(
        "json_text", raw_text
    )


def _records_schema(field_type: str) -> str:
    fields = "".join(f"{name} {field_type}, " for name in _FIELDS)
    return f"array<struct<{fields}_seal string>>"


def _parse_as_strings(text: Column) -> Column:
    """Parse the JSON into ``records`` with string fields, without length or nesting limits.

    The parser's key length limit cannot be raised, so long keys, which are never known fields, are
    blanked first. Deep nesting in a known field sets ``_refused``, as does invalid syntax.
    """
    return F.from_json(
        F.concat(
            F.lit('{"records":'), _blank_long_strings(text, r"[ \t\r\n]*+:"), F.lit("}")
        ),
        f"records {_records_schema('string')}, _refused string",
        _STRICT_JSON_ANY_DEPTH_OPTIONS | {"columnNameOfCorruptRecord": "_refused"},
    )


def _parse_as_variants(text: Column) -> Column:
    """Parse the JSON into records with variant fields, blanking long strings to keep them small.

    Unknown keys are skipped iteratively, but variants are built recursively, so lines that
    :func:`_parse_as_strings` marked as ``_refused`` must not be passed here.
    """
    return F.from_json(
        _blank_long_strings(text),
        _records_schema("variant"),
        _STRICT_JSON_ANY_DEPTH_OPTIONS,
    )


def _blank_long_strings(text: Column, followed_by: str = "") -> Column:
    """Replace each valid long string in the JSON with "", leaving any syntax errors in place.

    The pattern consumes every string, so it never mistakes a closing quote for an opening one.
    """
    pattern = f'(?s)(")(?:{_LONG_STRING_PATTERN}(?="{followed_by})|({_ANY_STRING_PATTERN}))("?)'
    return F.regexp_replace(text, pattern, "$1$2$3")


def accepted_captures(parsed: DataFrame) -> DataFrame:
    """Return the accepted captures from the output of :func:`parse_feed`."""
    return parsed.filter("accepted").drop("accepted", "json_text")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines, with their raw text, from the output of :func:`parse_feed`."""
    return parsed.filter("not accepted").select("origin", "line_id", "json_text")
