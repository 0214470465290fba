"""Tests that the play archive uses the fastest gzip compression level."""

from __future__ import annotations

import gzip

from hashmark.sources.csv_files import write_season_files


def test_archive_uses_fastest_gzip_level(spark, tmp_path):
    plays_df = spark.range(20_000).selectExpr(
        "id AS play_id", "2020 AS season", "concat('gain ', id % 97) AS play_text"
    )
    write_season_files(plays_df, str(tmp_path), {2020: plays_df.columns})
    compressed = max((path.read_bytes() for path in tmp_path.glob("*/*.gz")), key=len)
    fast_size, default_size = (
        len(gzip.compress(gzip.decompress(compressed), level)) for level in (1, 6)
    )
    assert abs(len(compressed) - fast_size) < abs(len(compressed) - default_size)
