"""CSV files as a data set: records across line breaks and splits, and the whole analysis."""

import csv
import io
import os
import random

import pytest

from cartlens.plans import pipeline, segment_jobs

CELLS = ["milk", "", "salt, coarse", 'say "hi"', "two\nlines", "cr\r\nlf", "\n\n", '5" pipe', "é", ",", '"', '\n"\n', "a b"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Made-up exports of every kind of cell, some with line breaks in many records."""
    rnd, root, want = random.Random(3), tmp_path_factory.mktemp("exports"), {}
    for number in range(6):
        plain = number % 3 == 0
        known = [c for c in CELLS if "\n" not in c] if plain else CELLS
        rows = [[rnd.choice(known) for _ in range(rnd.randint(1, 5))] for _ in range(120)]
        text, line_no, records = "﻿" if number == 1 else "", 1, {}
        end = "\r\n" if number == 2 else "\n"
        for row in rows:
            out = io.StringIO()
            csv.writer(out, lineterminator="").writerow(row)
            record = out.getvalue().replace('"5"" pipe"', '5" pipe')  # quotes inside a plain cell open nothing
            records[line_no] = [c or None for c in row]
            text += record + end
            line_no += record.count("\n") + 1
        path = root / ("sub" if number % 2 else "") / f"export {number}.csv"
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
        want[path.name] = records
    (root / "notes.txt").write_text("not,an,export")
    return str(root), want


def test_analysis_of_files_equals_that_of_their_lines(spark, tmp_path):
    rnd = random.Random(4)
    groups = [["pasta", "oil", "garlic, fresh"], ["diapers", "wipes", "milk"], ["beer", "nuts", "ice"]]
    lines = []
    for number in range(2):
        rows = [["item 1", "item 2"]] * (number == 0) + [rnd.sample(g, rnd.randint(1, 3)) for g in rnd.choices(groups, k=80)]
        out = io.StringIO()
        csv.writer(out, lineterminator="\n").writerows(rows)
        (tmp_path / f"{number}.csv").write_text(out.getvalue())
        lines += [(f"{number}.csv", i, line) for i, line in enumerate(out.getvalue().splitlines(), 1)]
    from_files = pipeline.analyse_csv_files(spark, str(tmp_path), k_range=(2, 4)).first()
    table = spark.createDataFrame(lines, "source_file string, line_no long, line string")
    from_lines = pipeline.analyse_csv_lines(table, k_range=(2, 4)).first()
    assert from_files == from_lines
    assert (from_files.n_files, from_files.n_rows, from_files.n_baskets, from_files.n_products) == (2, 160, 160, 9)
    assert from_files.support_used == 0.003 and from_files.rules_verified and from_files.n_rules > 0
    assert from_files.n_segments == 3 and from_files.top_lift > 2
    alone = spark.createDataFrame([("a", 1, "milk"), ("a", 2, "milk"), ("b", 1, "")], table.schema)
    row = pipeline.analyse_csv_lines(alone).first()
    assert (row.n_files, row.n_rows, row.n_baskets, row.n_rules, row.support_used, row.seed_product, row.n_segments) == (2, 2, 2, 0, None, None, 0)


def test_segments_under_other_settings(spark, small_dir):
    rows = segment_jobs.segment_parameter_comparison(spark, small_dir, [(50, 2, 3), (10 ** 9, 2, 3)]).collect()
    assert {r.min_frequency for r in rows} == {50} and min(r.frequency for r in rows) >= 50
    assert len(rows) == rows[0].n_products and {r.segment for r in rows} == set(range(rows[0].n_segments))
