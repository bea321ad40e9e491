"""Column expressions shared by the operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(column, F.lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return or_empty().cast("binary")


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(or_empty(), F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), body)[0]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Like ``let``, but avoids copying the result. Use this for large results."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def struct_of(**fields: Column) -> Column:
    """Build a struct from named fields. It sorts by those fields in argument order."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def pack_row(carry: Sequence[str] = ()) -> Column:
    """Nest ``doc_id`` and the ``carry`` columns in a ``row`` struct to avoid name collisions."""
    return F.struct(*(f"`{name}`" for name in dict.fromkeys(["doc_id", *carry]))).alias(
        "row"
    )


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the fields of ``row``, then ``result_cols``, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *result_cols)


def row_schema_with(df: DataFrame, fields_ddl: str) -> StructType:
    """Return a schema with the ``row`` column of ``df`` followed by the fields in ``fields_ddl``."""
    return StructType([df.schema["row"], *StructType.fromDDL(fields_ddl)]).toNullable()
