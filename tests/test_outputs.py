"""Outputs that read back as they were written, on rows made up here."""

from datetime import datetime
from tallyloom.runtime import output_dir
from tallyloom.sources.files import read_csv, write_csv

NOW = datetime(2024, 3, 1, 9)


def test_csv_keeps_spaces_quotes_and_line_breaks(spark, out_dir):
    labels = ["KLP ", " KLP", 'say "hi"', "two\nlines", "a,b", "\\", "é", None]
    rows = spark.createDataFrame(list(enumerate(labels)), "item int, merchant string")
    write_csv(rows, out_dir)
    assert sorted(map(tuple, read_csv(spark, out_dir, rows.schema).collect())) == list(enumerate(labels))


def test_deliveries_have_outputs_of_their_own(spark):
    places = {output_dir(spark, "ratings", folder) for folder in ("/a/2025-06", "/b/2025-06", "/a/2025-05", "/a/2025-06/")}
    assert len(places) == 3
