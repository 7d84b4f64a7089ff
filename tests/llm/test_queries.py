"""Check each operator on the test datasets against SQL, a reference implementation, or held-out labels."""

import re
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest

from loadwright.llm import queries, queries_sql
from tests.helpers import get_executed_plan, tables_folder

FIXED_RESULTS = {
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.words_left_without_repeats: queries_sql.WORDS_AFTER_SUBSTRING_DEDUP,
}

# License notices that appear in the test documents.
NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_url_filter_plan_avoids_python_udfs_nested_loop_joins_and_html_column(
    spark, corpus_dir
):
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|html",
        get_executed_plan(queries.url_verdicts(spark, corpus_dir)),
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    data_dir = tables_folder("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.88 and positive_rate_by_label[0] < 0.02
