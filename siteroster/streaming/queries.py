"""Queries that backfill the streaming jobs from the captures in a data folder.

The captures arrive in several batches, and the job is stopped and restarted between batches.
"""

from pyspark.sql import DataFrame, SparkSession

from siteroster.folders import Folder
from siteroster.functions.text import sha256
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.sources.tables import read_table
from siteroster.streaming.extraction import (
    GroupUsers,
    LatestCaptures,
    MemberObservations,
)
from siteroster.workspace import new_temp_path
