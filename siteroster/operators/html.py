"""Operators that parse HTML pages into rows.

Pages are parsed in the task that scans them, so only the few values extracted from each page are
shuffled, never the HTML itself.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BooleanType, StructField, StructType

from siteroster.functions import markup
from siteroster.functions import selectors as page_selectors
from siteroster.functions.selectors import ContainerItems, Selector, TableRows

# Pickle these two modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(page_selectors)

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def parse_pages(
    pages: DataFrame, selectors: Mapping[str, Selector], newest_by: Sequence[str] = ()
) -> DataFrame:
    """Replace ``html`` with one column per selector, parsing each page once.

    The new columns are null when ``html`` is null or cannot be decoded; the added ``parse_failed``
    column distinguishes the two cases. Filters and projections are not pushed down through this
    step, so apply them first.

    ``newest_by`` lists a key column followed by its ordering columns. Callers that keep only the
    latest row per key can pass it to drop rows superseded within the same Arrow batch before
    parsing. This keeps frequently recaptured pages cheap to process.

    If the session has no Arrow batch byte limit, it is set to ``BATCH_BYTES`` and stays set.
    """
    _limit_arrow_batch_size(pages.sparkSession)
    fields = [field for field in pages.schema if field.name != "html"]
    fields += [
        StructField(name, from_arrow_type(selector.type))
        for name, selector in selectors.items()
    ]
    fields += [StructField("parse_failed", BooleanType())]
    parse_batches = partial(
        page_selectors.select_from_batches, selectors=selectors, newest_by=newest_by
    )
    binary_pages = pages.withColumn("html", F.col("html").cast("binary"))
    return binary_pages.mapInArrow(parse_batches, StructType(fields))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch byte limit unless the session already has one.

    By default a Python worker receives 10,000 pages per batch and holds two batches in memory.
    Spark reads the limit only at execution time, so it must remain set.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def html_table_rows(
    pages: DataFrame, row_selector: TableRows, redelivered: bool = True
) -> DataFrame:
    """Return ``page_id, row_pos, row_key, cells`` for every row that the selector matches.

    Pass ``redelivered=False`` if ``page_id`` is unique, to skip deduplication and its shuffle.
    """
    parsed = parse_pages(pages.select("page_id", "html"), {"rows": row_selector}).where(
        F.size("rows") > 0
    )
    if redelivered:
        parsed = parsed.dropDuplicates(["page_id"])
    exploded = parsed.select("page_id", F.posexplode("rows").alias("row_pos", "row"))
    return exploded.select("page_id", "row_pos", "row.*")


def html_container_items(
    pages: DataFrame, containers: Mapping[str, ContainerItems], redelivered: bool = True
) -> DataFrame:
    """Return ``page_id, container, item_pos, item_value, item_label`` for each container item.

    Pass ``redelivered=False`` if ``page_id`` is unique, to skip deduplication and its shuffle.
    """
    parsed = parse_pages(pages.select("page_id", "html"), containers)
    if redelivered:
        parsed = parsed.dropDuplicates(["page_id"])
    return (
        parsed.unpivot("page_id", list(containers), "container", "items")
        .select("page_id", "container", F.posexplode("items").alias("item_pos", "item"))
        .select("page_id", "container", "item_pos", "item.*")
    )
