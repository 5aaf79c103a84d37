"""Tests for detecting spelling variants and typos in garden names. All names are fictional."""

import itertools
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from leafleague.plans.duckdb_sql import SUM_QTY
from leafleague.plans.quality import garden_name_typos, garden_name_variants
from tests.support import write_input_files, connect_duckdb, lot, collect_sorted


@pytest.mark.parametrize("tables", ["sample_data", "odd_data", "no_data"])
def test_variants_match_brute_force(spark, request, tables):
    data = request.getfixturevalue(tables)
    name_counts = connect_duckdb(data).execute(
        f"""SELECT garden_mdm, count(*) AS lots, {SUM_QTY} FROM sale_transactions
            WHERE garden_mdm IS NOT NULL GROUP BY ALL ORDER BY lots DESC, garden_mdm"""
    )
    by_normalized_name = defaultdict(list)
    for row in name_counts.fetchall():
        words = re.findall(
            r"[^ \t\r\n]+", unicodedata.normalize("NFKC", row[0]).upper()
        )
        by_normalized_name[" ".join(words)].append(row)

    assert collect_sorted(garden_name_variants(spark, data)) == sorted(
        (name, normalized_name, variants[0][0], lot_count, qty)
        for normalized_name, variants in by_normalized_name.items()
        for name, lot_count, qty in variants
        if normalized_name and len(variants) > 1
    )


def test_variants_ignore_unicode_form_case_and_whitespace_but_not_accents(
    spark, tmp_path
):
    variants = [
        "C\u00d4TE HILL",
        "co\u0302te\u00a0hill",
        "\tC\u00f4te \r\n \uff28ILL ",
        "Stra\u00dfe",
        "STRASSE",
    ]
    non_variants = ["COTE HILL", "", " ", "\u3000", None]
    names = [*variants, *non_variants, "Stra\u00dfe"]
    data = write_input_files(
        tmp_path, sale_transactions=[lot(name, 1, 1) for name in names]
    )

    actual = dict(
        collect_sorted(garden_name_variants(spark, data), "garden_mdm", "main_name")
    )

    assert actual == dict.fromkeys(variants[:3], variants[2]) | dict.fromkeys(
        variants[3:], "Stra\u00dfe"
    )


def generate_single_edits(name, alphabet):
    for i in range(len(name) + 1):
        head, tail = name[:i], name[i:]
        yield head + tail[1:]
        yield head + tail[:2][::-1] + tail[2:]
        for letter in alphabet:
            yield from (head + letter + tail, head + letter + tail[1:])


def test_typos_match_brute_force(spark, tmp_path):
    alphabet = "x=\U0001f343"
    names = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    counts = Counter({name: 1 + i * 7 % 13 for i, name in enumerate(names[::2])})
    data = write_input_files(
        tmp_path,
        sale_transactions=[lot(name, 1, 1) for name in [*counts.elements(), None]],
    )

    best_matches = {
        name: min(
            generate_single_edits(name, alphabet),
            key=lambda edit: (-counts[edit], edit),
        )
        for name in counts
    }

    assert collect_sorted(garden_name_typos(spark, data, times_commoner=2)) == sorted(
        (name, counts[name], counts[name], best_match, counts[best_match])
        for name, best_match in best_matches.items()
        if counts[best_match] >= 2 * counts[name]
    )


def test_detects_one_edit_but_not_two_at_end_of_long_name(spark, tmp_path):
    correct = "UPPER " * 15_000 + "VALLEY"
    one_edit = correct.replace("VALLEY", "VALLYE")
    two_edits = correct.replace("VALLEY", "WALLYE")
    lots = [lot(name, 1, 1) for name in [*[correct] * 10, one_edit, two_edits]]
    typos_df = garden_name_typos(
        spark, write_input_files(tmp_path, sale_transactions=lots)
    )
    assert collect_sorted(typos_df, "garden_mdm", "likely_name") == [
        (one_edit, correct)
    ]


def test_variants_are_not_typos_but_count_toward_normalized_name(spark, tmp_path):
    names = [*["HILL TOP"] * 18, "hILL TOP", "HILL TOP ", "hil top", "Hil  Top"]
    data = write_input_files(
        tmp_path, sale_transactions=[lot(name, 1, 1) for name in names]
    )
    assert collect_sorted(garden_name_typos(spark, data)) == [
        ("Hil  Top", 2, 2, "HILL TOP", 20)
    ]
