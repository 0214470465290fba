from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hashmark.llm import jobs
from hashmark.llm.exact_copies import DUPLICATE_GROUPS_SQL, find_exact_duplicates
from tests.comparing import assert_same_rows, query
from tests.llm.corpora import create_documents_df, id_order


def test_edge_cases_match_reference_sql(spark, awkward, tmp_path):
    awkward.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        jobs.exact_dedup(spark, str(tmp_path)), query(tmp_path, DUPLICATE_GROUPS_SQL)
    )


def test_edge_cases_match_reference_grouping(awkward, awkward_rows):
    groups, expected = defaultdict(list), Counter()
    for doc_id, text, _ in sorted(
        awkward_rows, key=lambda row: (-len(row[1] or ""), id_order(row[0]))
    ):
        groups[re.sub("[ \t-\r]", "", text or "")].append(doc_id)
    for text, doc_ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, doc_ids[0], len(doc_ids), rank == 0, digest)
            for rank, doc_id in enumerate(doc_ids)
        )
    assert Counter(map(tuple, find_exact_duplicates(awkward).collect())) == expected


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.exact_dedup(spark, sample_dir), query(sample_dir, DUPLICATE_GROUPS_SQL)
    )


def test_hash_collisions_and_salting_do_not_change_groups(spark):
    rows = [(doc_id, "same text") for doc_id in range(300)]
    rows += [(400, "same  text"), (399, "same\t\ttext"), (500, "other")]
    result_df = find_exact_duplicates(
        create_documents_df(spark, rows, partitions=9),
        digest=lambda _: F.lit("x"),
        partitions_per_salt=2,
    )
    assert {(row.keep_id, row.group_size) for row in result_df.collect()} == {
        (399, 302),
        (500, 1),
    }
    assert sorted(row.doc_id for row in result_df.filter("kept").collect()) == [
        399,
        500,
    ]


def test_empty_input(no_documents):
    assert find_exact_duplicates(no_documents).count() == 0
