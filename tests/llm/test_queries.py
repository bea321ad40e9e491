"""Test the named queries and their CLI on the sample documents."""

import pyarrow.parquet as pq
import pytest

from siteroster.llm import __main__ as command_line
from siteroster.llm import queries
from siteroster.sinks.snapshots import Snapshot
from tests.support import assert_same_rows

LICENSE_NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


def test_cli_writes_all_detected_licenses(spark, data_dir, folder, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["document_licenses", "--data", data_dir, "--output", folder.path]
    )
    documents = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    expected = [
        (
            row["doc_id"],
            sorted(
                spdx_id
                for notice, spdx_id in LICENSE_NOTICES.items()
                if notice in row["text"]
            ),
        )
        for row in documents
    ]
    saved_df = Snapshot(folder / "out").read("document_licenses")
    assert sum(bool(licenses) for _, licenses in expected) > 10
    assert_same_rows(saved_df.select("doc_id", "licenses"), expected)


def test_training_batches_preserve_token_counts_with_low_padding(spark, data_dir):
    batches_df = queries.training_batches(spark, data_dir)
    paragraphs_df = queries.paragraph_tokens(spark, data_dir)
    assert_same_rows(
        *(df.groupBy("doc_id").sum("n_tokens") for df in (batches_df, paragraphs_df))
    )
    assert batches_df.selectExpr("sum(n_tokens) / sum(padded_length)").first()[0] > 0.88
